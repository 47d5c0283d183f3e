-- Typed readings from the data lines (line 1 on) of .stm station members.
WITH ml AS (
    SELECT archive, file_path, line_no, trim(coalesce(line, ''), E' \t\r\n') AS t FROM file_lines
    WHERE NOT is_dir AND lower(file_path) LIKE '%.stm' AND line_no >= 1
), tok AS (
    SELECT archive, file_path, line_no, regexp_split_to_array(t, '\s*,\s*|\s+') AS k FROM ml
    WHERE t <> '' AND NOT starts_with(t, '#')
)
SELECT archive, file_path, line_no,
       CAST(try_strptime(k[1] || ' ' || k[2], '%Y/%m/%d %H:%M') AS TIMESTAMP) AS ts,
       CAST(k[3] AS DOUBLE) AS value, k[4] AS quality_flag, k[5] AS provider_flag
FROM tok
WHERE try_strptime(k[1] || ' ' || k[2], '%Y/%m/%d %H:%M') IS NOT NULL
  AND regexp_full_match(coalesce(k[3], ''), '[-+]?[0-9]+(\.[0-9]*)?')

-- Coordinates from the first of lines 1-19 (not blank, not '#') whose first two tokens form a plausible pair.
WITH m AS (
    SELECT archive, member_no, line_no, trim(coalesce(line, ''), E' \t\r\n') AS t FROM file_lines
    WHERE NOT is_dir AND (lower(file_path) LIKE '%.stm' OR lower(file_path) LIKE '%.csv' OR lower(file_path) LIKE '%sm\_%' ESCAPE '\')
      AND line_no BETWEEN 1 AND 19
), k AS (
    SELECT archive, member_no, line_no,
           list_filter(regexp_split_to_array(t, '[,\s]+'), lambda x: x <> '') AS tok
    FROM m WHERE t <> '' AND NOT starts_with(t, '#')
), v AS (
    SELECT archive, member_no, line_no, TRY_CAST(tok[1] AS DOUBLE) AS latitude, TRY_CAST(tok[2] AS DOUBLE) AS longitude
    FROM k WHERE len(tok) >= 2
      AND regexp_full_match(tok[1], '[-+]?[0-9]+(\.[0-9]*)?') AND regexp_full_match(tok[2], '[-+]?[0-9]+(\.[0-9]*)?')
)
SELECT archive, member_no, arg_min(latitude, line_no) AS latitude, arg_min(longitude, line_no) AS longitude
FROM v
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND abs(latitude) >= 0.001 AND abs(longitude) >= 0.001 AND latitude <> longitude
GROUP BY 1, 2

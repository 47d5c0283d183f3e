-- Network, station and sensor names from member paths with at least two parts.
WITH m AS (
    SELECT DISTINCT archive, member_no, file_path FROM file_lines
    WHERE NOT is_dir AND (lower(file_path) LIKE '%.stm' OR lower(file_path) LIKE '%.csv' OR lower(file_path) LIKE '%sm\_%' ESCAPE '\')
), p AS (
    SELECT archive, member_no, list_filter(string_split(replace(file_path, '\', '/'), '/'), lambda x: x <> '') AS parts FROM m
)
SELECT archive, member_no, parts[1] AS network, parts[2] AS station,
       CASE WHEN strpos(parts[-1], '.') > 0 THEN regexp_replace(parts[-1], '\.[^.]*$', '') ELSE parts[-1] END AS sensor
FROM p WHERE len(parts) >= 2

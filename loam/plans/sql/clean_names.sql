-- Names from member paths: underscores to spaces, trimmed, names over 50 characters cut to the first word.
WITH m AS (
    SELECT DISTINCT archive, member_no, file_path FROM file_lines
    WHERE NOT is_dir AND (lower(file_path) LIKE '%.stm' OR lower(file_path) LIKE '%.csv' OR lower(file_path) LIKE '%sm\_%' ESCAPE '\')
), p AS (
    SELECT archive, member_no, list_filter(string_split(replace(file_path, '\', '/'), '/'), lambda x: x <> '') AS parts FROM m
), ids AS (
    SELECT archive, member_no, parts[1] AS network, parts[2] AS station,
           CASE WHEN strpos(parts[-1], '.') > 0 THEN regexp_replace(parts[-1], '\.[^.]*$', '') ELSE parts[-1] END AS sensor
    FROM p WHERE len(parts) >= 2
), t AS (
    SELECT archive, member_no,
           trim(replace(network, '_', ' '), E' \t\r\n') AS network,
           trim(replace(station, '_', ' '), E' \t\r\n') AS station,
           trim(replace(sensor, '_', ' '), E' \t\r\n') AS sensor
    FROM ids
)
SELECT archive, member_no,
       CASE WHEN length(network) > 50 THEN split_part(network, ' ', 1) ELSE network END AS network,
       CASE WHEN length(station) > 50 THEN split_part(station, ' ', 1) ELSE station END AS station,
       CASE WHEN length(sensor) > 50 THEN split_part(sensor, ' ', 1) ELSE sensor END AS sensor
FROM t

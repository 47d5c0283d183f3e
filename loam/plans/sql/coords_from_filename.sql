-- Coordinates from the first NUM_NUM of each member's base name, when that pair is plausible.
WITH m AS (
    SELECT DISTINCT archive, member_no, file_path FROM file_lines
    WHERE NOT is_dir AND (lower(file_path) LIKE '%.stm' OR lower(file_path) LIKE '%.csv' OR lower(file_path) LIKE '%sm\_%' ESCAPE '\')
), h AS (
    SELECT archive, member_no,
           regexp_extract(regexp_extract(file_path, '([^/\\]*)$', 1), '([-+]?\d+\.?\d*)_([-+]?\d+\.?\d*)', 1) AS a,
           regexp_extract(regexp_extract(file_path, '([^/\\]*)$', 1), '([-+]?\d+\.?\d*)_([-+]?\d+\.?\d*)', 2) AS b
    FROM m
), v AS (
    SELECT archive, member_no, CAST(a AS DOUBLE) AS latitude, CAST(b AS DOUBLE) AS longitude FROM h WHERE a <> ''
)
SELECT * FROM v
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND abs(latitude) >= 0.001 AND abs(longitude) >= 0.001 AND latitude <> longitude

-- Coordinates from 'latitude: x' / 'longitude = y' lines among lines 0-49; the last in-range line wins.
WITH m AS (
    SELECT archive, member_no, line_no, line FROM file_lines
    WHERE NOT is_dir AND (lower(file_path) LIKE '%.stm' OR lower(file_path) LIKE '%.csv' OR lower(file_path) LIKE '%sm\_%' ESCAPE '\')
      AND line_no <= 49
), h AS (
    SELECT archive, member_no, line_no,
           TRY_CAST(nullif(regexp_extract(line, '(?i)latitude\s*[=:]\s*([-+]?\d+\.?\d*)', 1), '') AS DOUBLE) AS lat,
           TRY_CAST(nullif(regexp_extract(line, '(?i)longitude\s*[=:]\s*([-+]?\d+\.?\d*)', 1), '') AS DOUBLE) AS lon
    FROM m
), a AS (
    SELECT archive, member_no,
           arg_max(lat, line_no) FILTER (WHERE lat BETWEEN -90 AND 90) AS latitude,
           arg_max(lon, line_no) FILTER (WHERE lon BETWEEN -180 AND 180) AS longitude
    FROM h GROUP BY 1, 2
)
SELECT * FROM a WHERE latitude IS NOT NULL AND longitude IS NOT NULL

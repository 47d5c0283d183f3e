-- Final catalog counts and coordinate ranges.
WITH m AS (
    SELECT DISTINCT archive, member_no, file_path FROM file_lines
    WHERE NOT is_dir AND (lower(file_path) LIKE '%.stm' OR lower(file_path) LIKE '%.csv' OR lower(file_path) LIKE '%sm\_%' ESCAPE '\')
), ml AS (
    SELECT archive, member_no, line_no, line, trim(coalesce(line, ''), E' \t\r\n') AS t FROM file_lines
    WHERE NOT is_dir AND (lower(file_path) LIKE '%.stm' OR lower(file_path) LIKE '%.csv' OR lower(file_path) LIKE '%sm\_%' ESCAPE '\')
), labels AS (
    SELECT archive, member_no,
           arg_max(lat, line_no) FILTER (WHERE lat BETWEEN -90 AND 90) AS latitude,
           arg_max(lon, line_no) FILTER (WHERE lon BETWEEN -180 AND 180) AS longitude
    FROM (SELECT archive, member_no, line_no,
                 TRY_CAST(nullif(regexp_extract(line, '(?i)latitude\s*[=:]\s*([-+]?\d+\.?\d*)', 1), '') AS DOUBLE) AS lat,
                 TRY_CAST(nullif(regexp_extract(line, '(?i)longitude\s*[=:]\s*([-+]?\d+\.?\d*)', 1), '') AS DOUBLE) AS lon
          FROM ml WHERE line_no <= 49)
    GROUP BY 1, 2
), meta_lines AS (
    SELECT archive, member_no, line_no,
           list_transform(regexp_extract_all(t, '[-+]?\d+\.?\d*'), lambda x: CAST(x AS DOUBLE)) AS nums
    FROM ml
    WHERE line_no <= 99
      AND ((starts_with(t, '#') AND contains(lower(t), 'station')) OR contains(lower(t), 'location')
           OR contains(lower(t), 'coordinates') OR contains(lower(t), 'position') OR regexp_matches(t, '[-+]?\d+\.\d{4,}'))
), meta_pairs AS (
    SELECT archive, member_no, line_no,
           list_filter(flatten(list_transform(range(1, len(nums)), lambda i: [
               {'lat': nums[i], 'lon': nums[i + 1]}, {'lat': nums[i + 1], 'lon': nums[i]}])),
               lambda p: p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180 AND abs(p.lat) >= 0.001
                         AND abs(p.lon) >= 0.001 AND p.lat <> p.lon)[1] AS pair
    FROM meta_lines WHERE len(nums) >= 2
), meta AS (
    SELECT archive, member_no, arg_min(pair, line_no) AS pair FROM meta_pairs WHERE pair IS NOT NULL GROUP BY 1, 2
), data_tok AS (
    SELECT archive, member_no, line_no, list_filter(regexp_split_to_array(t, '[,\s]+'), lambda x: x <> '') AS tok
    FROM ml WHERE line_no BETWEEN 1 AND 19 AND t <> '' AND NOT starts_with(t, '#')
), data_v AS (
    SELECT archive, member_no, line_no, TRY_CAST(tok[1] AS DOUBLE) AS lat, TRY_CAST(tok[2] AS DOUBLE) AS lon
    FROM data_tok WHERE len(tok) >= 2
      AND regexp_full_match(tok[1], '[-+]?[0-9]+(\.[0-9]*)?') AND regexp_full_match(tok[2], '[-+]?[0-9]+(\.[0-9]*)?')
), pdata AS (
    SELECT archive, member_no, arg_min(lat, line_no) AS lat, arg_min(lon, line_no) AS lon FROM data_v
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND abs(lat) >= 0.001 AND abs(lon) >= 0.001 AND lat <> lon
    GROUP BY 1, 2
), fname AS (
    SELECT archive, member_no, TRY_CAST(a AS DOUBLE) AS lat, TRY_CAST(b AS DOUBLE) AS lon FROM (
        SELECT archive, member_no,
               regexp_extract(regexp_extract(file_path, '([^/\\]*)$', 1), '([-+]?\d+\.?\d*)_([-+]?\d+\.?\d*)', 1) AS a,
               regexp_extract(regexp_extract(file_path, '([^/\\]*)$', 1), '([-+]?\d+\.?\d*)_([-+]?\d+\.?\d*)', 2) AS b
        FROM m) WHERE a <> ''
), fn AS (
    SELECT * FROM fname WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
      AND abs(lat) >= 0.001 AND abs(lon) >= 0.001 AND lat <> lon
), parts AS (
    SELECT archive, member_no, file_path, list_filter(string_split(replace(file_path, '\', '/'), '/'), lambda x: x <> '') AS p FROM m
), names AS (
    SELECT archive, member_no, file_path,
           trim(replace(p[1], '_', ' '), E' \t\r\n') AS n,
           trim(replace(p[2], '_', ' '), E' \t\r\n') AS s,
           trim(replace(CASE WHEN strpos(p[-1], '.') > 0 THEN regexp_replace(p[-1], '\.[^.]*$', '') ELSE p[-1] END, '_', ' '), E' \t\r\n') AS x
    FROM parts WHERE len(p) >= 2
), clean AS (
    SELECT archive, member_no, file_path,
           CASE WHEN length(n) > 50 THEN split_part(n, ' ', 1) ELSE n END AS network,
           CASE WHEN length(s) > 50 THEN split_part(s, ' ', 1) ELSE s END AS station,
           CASE WHEN length(x) > 50 THEN split_part(x, ' ', 1) ELSE x END AS sensor
    FROM names
), resolved AS (
    SELECT c.archive, c.member_no, c.file_path, c.network, c.station, c.sensor,
           CASE WHEN l.latitude IS NOT NULL AND l.longitude IS NOT NULL THEN l.latitude
                WHEN mt.pair IS NOT NULL THEN mt.pair.lat WHEN d.lat IS NOT NULL THEN d.lat ELSE f.lat END AS latitude,
           CASE WHEN l.latitude IS NOT NULL AND l.longitude IS NOT NULL THEN l.longitude
                WHEN mt.pair IS NOT NULL THEN mt.pair.lon WHEN d.lat IS NOT NULL THEN d.lon ELSE f.lon END AS longitude,
           CASE WHEN l.latitude IS NOT NULL AND l.longitude IS NOT NULL THEN 'header'
                WHEN mt.pair IS NOT NULL THEN 'metadata' WHEN d.lat IS NOT NULL THEN 'pattern_match'
                WHEN f.lat IS NOT NULL THEN 'filename' END AS source
    FROM clean c
    LEFT JOIN labels l USING (archive, member_no)
    LEFT JOIN meta mt USING (archive, member_no)
    LEFT JOIN pdata d USING (archive, member_no)
    LEFT JOIN fn f USING (archive, member_no)
)
SELECT count(*) AS sensors, count(DISTINCT station) AS stations, count(DISTINCT network) AS networks,
       min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
FROM (SELECT DISTINCT network, station, sensor, latitude, longitude FROM resolved
      WHERE source IS NOT NULL AND latitude <> 0 AND longitude <> 0 AND latitude <> longitude)

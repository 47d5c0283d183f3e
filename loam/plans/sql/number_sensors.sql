-- 0-based position of each sensor within its network, by slash-normalised file path then sensor_id.
SELECT sensor_id, continent, network,
       CAST(row_number() OVER (PARTITION BY continent, network
                               ORDER BY replace(file_path, '\', '/') COLLATE "binary", sensor_id) - 1 AS INTEGER) AS position
FROM sensors

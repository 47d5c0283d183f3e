-- Average of each station's daily soil-moisture profile from the surface down to one metre.
WITH daily AS (
    SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS value
    FROM (SELECT DISTINCT sensor_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
          FROM readings WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture')
    GROUP BY 1, 2
), depths AS (
    SELECT sensor_id, continent, network, station, round((depth_from + depth_to) / 2 * 1000) / 1000 AS depth
    FROM sensors WHERE NOT isnan(depth_from) AND NOT isnan(depth_to)
), levels AS (
    SELECT continent, network, station, date, depth, avg(value) AS value
    FROM daily JOIN depths USING (sensor_id)
    WHERE value BETWEEN 0 AND 1 AND depth >= 0
    GROUP BY ALL
), layers AS (
    SELECT *, lead(depth) OVER below AS next_depth, lead(value) OVER below AS next_value, row_number() OVER below = 1 AS first
    FROM levels WINDOW below AS (PARTITION BY continent, network, station, date ORDER BY depth)
), water AS (
    SELECT *,
        CASE WHEN first THEN value * least(depth, 1) ELSE 0 END AS above,
        CASE WHEN depth >= 1 THEN 0
             WHEN next_depth IS NULL THEN value * (1 - depth)
             WHEN next_depth <= 1 THEN (value + next_value) / 2 * (next_depth - depth)
             ELSE (value + value + (next_value - value) * (1 - depth) / (next_depth - depth)) / 2 * (1 - depth) END AS beneath
    FROM layers
)
SELECT continent, network, station, date, sum(above + beneath) AS root_zone, count(*) AS depths, min(depth) AS min_depth, max(depth) AS max_depth
FROM water GROUP BY 1, 2, 3, 4

-- Per network: sensors, deduplicated rows, first and last timestamp, distinct time points and day span.
WITH sm AS (
    SELECT DISTINCT continent, network, sensor_id, ts, value
    FROM readings
    WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture'
)
SELECT continent, network, count(DISTINCT sensor_id) AS sensors, count(*) AS rows,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS time_points,
       CAST(min(ts) AS DATE) AS first_date, CAST(max(ts) AS DATE) AS last_date,
       CAST(CAST(max(ts) AS DATE) - CAST(min(ts) AS DATE) + 1 AS INTEGER) AS span_days
FROM sm GROUP BY 1, 2

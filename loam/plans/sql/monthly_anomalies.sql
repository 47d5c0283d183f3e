-- Each month's mean against the average of the same month in all years of the sensor.
WITH sm AS (
    SELECT DISTINCT sensor_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM readings
    WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture'
), d AS (
    SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS v
    FROM sm GROUP BY 1, 2
), daily AS (
    SELECT sensor_id, date, CASE WHEN v BETWEEN 0 AND 1 THEN v END AS value
    FROM d
), months AS (
    SELECT sensor_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days, avg(value) AS month_mean
    FROM daily WHERE value IS NOT NULL GROUP BY 1, 2
), normals AS (
    SELECT sensor_id, month(month) AS m, count(*) AS years, avg(month_mean) AS normal, stddev_pop(month_mean) AS deviation
    FROM months GROUP BY 1, 2
)
SELECT sensor_id, month, days, month_mean, years, normal, month_mean - normal AS anomaly,
       CASE WHEN deviation >= 1e-9 THEN (month_mean - normal) / deviation END AS score
FROM months JOIN normals USING (sensor_id) WHERE m = month(month)

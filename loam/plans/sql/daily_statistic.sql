-- Masked daily mean per soil-moisture sensor and observed day.
WITH sm AS (
    SELECT DISTINCT sensor_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM readings
    WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture'
), d AS (
    SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS v
    FROM sm GROUP BY 1, 2
)
SELECT sensor_id, date,
       CASE WHEN v BETWEEN 0 AND 1 AND v NOT IN (-9999, -999) THEN v END AS value
FROM d

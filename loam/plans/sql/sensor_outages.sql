-- Runs of days without a valid daily mean between two valid days of a sensor.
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
), valid AS (
    SELECT sensor_id, date, value,
           lag(date) OVER w AS before, lag(value) OVER w AS mean_before
    FROM daily WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY sensor_id ORDER BY date)
)
SELECT v.sensor_id, before + 1 AS start_date, v.date - 1 AS end_date, v.date - before - 1 AS days,
       (SELECT count(*) FROM daily i WHERE i.sensor_id = v.sensor_id AND i.date > v.before AND i.date < v.date) AS days_with_lines,
       mean_before, v.value AS mean_after
FROM valid v
WHERE v.date - before > 1

-- Statistics of each sensor's daily means over weeks from Monday and calendar months.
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
), periods AS (
    SELECT sensor_id, 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS period_start, 7 AS length, value
    FROM daily WHERE value IS NOT NULL
    UNION ALL
    SELECT sensor_id, 'month', CAST(date_trunc('month', date) AS DATE), day(last_day(date)), value
    FROM daily WHERE value IS NOT NULL
)
SELECT sensor_id, period, period_start, count(*) AS days, 100.0 * count(*) / length AS coverage,
       avg(value) AS mean, min(value) AS min, max(value) AS max, stddev_pop(value) AS std,
       quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90
FROM periods GROUP BY sensor_id, period, period_start, length

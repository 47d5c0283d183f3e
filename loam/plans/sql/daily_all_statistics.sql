-- All six daily statistics per soil-moisture sensor-day, each masked to [0, 1] after aggregation.
WITH sm AS (
    SELECT DISTINCT sensor_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM readings
    WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture'
), d AS (
    SELECT sensor_id, CAST(ts AS DATE) AS date,
           avg(value) AS mean, median(value) AS median, min(value) AS min, max(value) AS max,
           sum(value) AS sum, stddev_pop(value) AS std
    FROM sm GROUP BY 1, 2
), u AS (
    SELECT sensor_id, date, s.statistic,
           CASE s.statistic WHEN 'mean' THEN mean WHEN 'median' THEN median WHEN 'min' THEN min
                            WHEN 'max' THEN max WHEN 'sum' THEN sum ELSE std END AS v
    FROM d, (VALUES ('mean'), ('median'), ('min'), ('max'), ('sum'), ('std')) AS s(statistic)
)
SELECT sensor_id, date, statistic,
       CASE WHEN v BETWEEN 0 AND 1 AND v NOT IN (-9999, -999) THEN v END AS value
FROM u

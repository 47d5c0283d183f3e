-- Every soil-moisture sensor on every day of its network's span, with the masked daily mean.
WITH sm AS (
    SELECT DISTINCT continent, network, sensor_id, ts,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM readings
    WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture'
), spans AS (
    SELECT continent, network, min(CAST(ts AS DATE)) AS d0, max(CAST(ts AS DATE)) AS d1 FROM sm GROUP BY 1, 2
), members AS (
    SELECT DISTINCT continent, network, sensor_id FROM sm
), daily AS (
    SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS v
    FROM (SELECT DISTINCT sensor_id, ts, value FROM sm) GROUP BY 1, 2
), spine AS (
    SELECT m.continent, m.network, m.sensor_id, CAST(g.d AS DATE) AS date
    FROM members m JOIN spans s USING (continent, network),
         LATERAL generate_series(s.d0, s.d1, INTERVAL 1 DAY) AS g(d)
)
SELECT s.continent, s.network, s.sensor_id, s.date,
       CASE WHEN d.v BETWEEN 0 AND 1 AND d.v NOT IN (-9999, -999) THEN d.v END AS mean
FROM spine s LEFT JOIN daily d USING (sensor_id, date)

-- Masked daily statistics of known sensors on their network calendar, minus units in the ledger.
WITH sm AS (
    SELECT DISTINCT s.continent, s.network, r.sensor_id, r.ts,
           CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
    FROM readings r JOIN sensors s ON s.sensor_id = r.sensor_id
    WHERE replace(lower(trim(r.variable)), ' ', '_') = 'soil_moisture'
), spans AS (
    SELECT continent, network, min(CAST(ts AS DATE)) AS d0, max(CAST(ts AS DATE)) AS d1 FROM sm GROUP BY 1, 2
), members AS (
    SELECT DISTINCT continent, network, sensor_id FROM sm
), daily AS (
    SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS mean, max(value) AS max, min(value) AS min,
           stddev_pop(value) AS std, median(value) AS median
    FROM (SELECT DISTINCT sensor_id, ts, value FROM sm) GROUP BY 1, 2
), spine AS (
    SELECT m.continent, m.network, m.sensor_id, CAST(g.d AS DATE) AS date
    FROM members m JOIN spans s USING (continent, network), LATERAL generate_series(s.d0, s.d1, INTERVAL 1 DAY) AS g(d)
), ext AS (
    SELECT st.statistic, sp.continent, sp.network, sp.sensor_id, sp.date,
           CASE st.statistic WHEN 'mean' THEN d.mean WHEN 'max' THEN d.max WHEN 'min' THEN d.min
                             WHEN 'std' THEN d.std ELSE d.median END AS v
    FROM spine sp LEFT JOIN daily d USING (sensor_id, date),
         (VALUES ('mean'), ('max'), ('min'), ('std'), ('median')) AS st(statistic)
)
SELECT e.statistic, e.continent, e.network, e.sensor_id, s.station, s.sensor_name, s.latitude, s.longitude, e.date,
       CASE WHEN v BETWEEN 0 AND 1 AND v NOT IN (-9999, -999) THEN v END AS value
FROM ext e JOIN sensors s ON s.sensor_id = e.sensor_id
WHERE NOT EXISTS (SELECT 1 FROM completed_units c WHERE c.job = 'daily_extract' AND c.continent = e.continent
                  AND c.network = e.network AND c.unit = e.statistic)

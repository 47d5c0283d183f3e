-- The sensor summary with ten-character GIS column names and a WKT point.
WITH summary AS (
WITH sm AS (
    SELECT DISTINCT s.continent, s.network, r.sensor_id, r.ts,
           CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
    FROM readings r JOIN sensors s ON s.sensor_id = r.sensor_id
    WHERE replace(lower(trim(r.variable)), ' ', '_') = 'soil_moisture'
), spans AS (
    SELECT continent, network, min(CAST(ts AS DATE)) AS d0, max(CAST(ts AS DATE)) AS d1,
           CAST(max(CAST(ts AS DATE)) - min(CAST(ts AS DATE)) + 1 AS BIGINT) AS span_days
    FROM sm GROUP BY 1, 2
), members AS (
    SELECT DISTINCT continent, network, sensor_id FROM sm
), daily AS (
    SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS mean
    FROM (SELECT DISTINCT sensor_id, ts, value FROM sm) GROUP BY 1, 2
), per AS (
    SELECT m.continent, m.network, m.sensor_id, sp.span_days,
           d.mean,
           CASE WHEN d.mean BETWEEN 0 AND 1 AND d.mean NOT IN (-9999, -999) THEN d.mean END AS good
    FROM members m JOIN spans sp USING (continent, network)
    LEFT JOIN daily d ON d.sensor_id = m.sensor_id AND d.date BETWEEN sp.d0 AND sp.d1
), agg AS (
    SELECT continent, network, sensor_id, any_value(span_days) AS span_days,
           avg(good) AS sm_mean, stddev_pop(good) AS sm_std, min(good) AS sm_min, max(good) AS sm_max,
           median(good) AS sm_median, count(good) AS data_count,
           min(mean) AS original_range_min, max(mean) AS original_range_max
    FROM per GROUP BY 1, 2, 3
)
SELECT a.sensor_id, s.network, s.station, s.sensor_name, s.latitude, s.longitude,
       a.sm_mean, a.sm_std, a.sm_min, a.sm_max, a.sm_median, a.data_count,
       100.0 * a.data_count / a.span_days AS data_coverage,
       a.span_days - a.data_count AS invalid_count,
       a.original_range_min, a.original_range_max
FROM agg a JOIN sensors s
  ON s.sensor_id = a.sensor_id AND s.continent = a.continent AND s.network = a.network
), extra AS (
    SELECT s.sensor_id, s.elevation, s.depth_from, s.depth_to, s.clay_fraction, s.sand_fraction, s.silt_fraction, s.organic_carbon
    FROM sensors s
)
SELECT m.sensor_id, m.network, m.station, m.sensor_name AS sensor_nm, m.latitude AS lat, m.longitude AS lon,
       e.elevation, e.depth_from, e.depth_to, e.clay_fraction AS clay_frac, e.sand_fraction AS sand_frac,
       e.silt_fraction AS silt_frac, e.organic_carbon AS org_carbon, m.sm_mean, m.sm_std, m.sm_min, m.sm_max,
       m.sm_median, m.data_count, m.data_coverage AS data_cov, m.invalid_count AS invalid_ct,
       m.original_range_min AS orig_min, m.original_range_max AS orig_max,
       'POINT (' || regexp_replace(CAST(m.longitude AS VARCHAR), '\.0$', '') || ' '
                 || regexp_replace(CAST(m.latitude AS VARCHAR), '\.0$', '') || ')' AS geometry
FROM summary m LEFT JOIN extra e USING (sensor_id)

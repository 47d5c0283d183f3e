-- Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts of per-sensor mean and std.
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
), v AS (
    SELECT 'sm_mean' AS measure, sm_mean AS value FROM summary WHERE sm_mean IS NOT NULL
    UNION ALL
    SELECT 'sm_std', sm_std FROM summary WHERE sm_std IS NOT NULL
), q AS (
    SELECT measure, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM v GROUP BY 1
), w AS (
    SELECT q.measure, min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
           max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
    FROM v JOIN q USING (measure) GROUP BY 1
)
SELECT q.measure, q.n, q.q1, q.median, q.q3, w.whisker_lo, w.whisker_hi,
       (SELECT count(*) FROM v WHERE v.measure = q.measure AND (v.value < w.whisker_lo OR v.value > w.whisker_hi)) AS outliers
FROM q JOIN w USING (measure)

-- Per network totals of the sensor summary.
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
    SELECT m.continent, m.network, m.sensor_id, sp.span_days, d.mean,
           CASE WHEN d.mean BETWEEN 0 AND 1 AND d.mean NOT IN (-9999, -999) THEN d.mean END AS good
    FROM members m JOIN spans sp USING (continent, network)
    LEFT JOIN daily d ON d.sensor_id = m.sensor_id AND d.date BETWEEN sp.d0 AND sp.d1
), summary AS (
    SELECT p.continent, p.network, p.sensor_id, any_value(p.span_days) AS span_days,
           min(p.good) AS sm_min, max(p.good) AS sm_max, count(p.good) AS data_count,
           min(p.mean) AS omin, max(p.mean) AS omax
    FROM per p JOIN sensors s
      ON s.sensor_id = p.sensor_id AND s.continent = p.continent AND s.network = p.network
    GROUP BY 1, 2, 3
)
SELECT continent, network, count(*) AS sensors,
       CAST(sum(span_days - data_count) AS BIGINT) AS total_invalid,
       avg(100.0 * data_count / span_days) AS mean_coverage,
       count(*) FILTER (WHERE 100.0 * data_count / span_days > 50) AS sensors_above_50,
       min(omin) AS original_min, max(omax) AS original_max,
       min(sm_min) AS cleaned_min, max(sm_max) AS cleaned_max,
       CAST(sum(data_count) AS BIGINT) AS valid_days, CAST(sum(span_days) AS BIGINT) AS total_days
FROM summary GROUP BY 1, 2

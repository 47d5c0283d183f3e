-- Unmasked daily mean, max, min and sample std with text and numeric metadata attributes.
WITH sm AS (
    SELECT DISTINCT sensor_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM readings WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture'
), d AS (
    SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS mean, max(value) AS max, min(value) AS min,
           stddev_samp(value) AS std
    FROM sm GROUP BY 1, 2 HAVING count(value) > 0
), firsts AS (
    SELECT sensor_id, key, arg_min(val, seq) AS val FROM sensor_metadata GROUP BY 1, 2
), meta AS (
    SELECT sensor_id,
           coalesce(max(val) FILTER (WHERE key = 'climate_KG'), 'Unknown') AS climate_KG,
           coalesce(max(val) FILTER (WHERE key = 'lc_2010'), 'Unknown') AS lc_2010,
           coalesce(max(val) FILTER (WHERE key = 'instrument'), 'Unknown') AS instrument,
           max(val) FILTER (WHERE key = 'clay_fraction') AS clay,
           max(val) FILTER (WHERE key = 'sand_fraction') AS sand
    FROM firsts GROUP BY 1
)
SELECT d.sensor_id, d.date, d.mean, d.max, d.min, d.std, s.network, s.station, s.latitude, s.longitude,
       coalesce(m.climate_KG, 'Unknown') AS climate_KG, coalesce(m.lc_2010, 'Unknown') AS lc_2010,
       coalesce(m.instrument, 'Unknown') AS instrument,
       CASE WHEN regexp_full_match(trim(m.clay, E' \t\r\n'), '[-+]?[0-9]+(\.[0-9]*)?') THEN CAST(trim(m.clay, E' \t\r\n') AS DOUBLE) END AS clay_fraction,
       CASE WHEN regexp_full_match(trim(m.sand, E' \t\r\n'), '[-+]?[0-9]+(\.[0-9]*)?') THEN CAST(trim(m.sand, E' \t\r\n') AS DOUBLE) END AS sand_fraction
FROM d LEFT JOIN sensors s USING (sensor_id) LEFT JOIN meta m USING (sensor_id)

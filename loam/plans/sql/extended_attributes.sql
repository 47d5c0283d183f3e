-- Sixteen metadata attributes per sensor from the key/value lines, the smallest seq winning per key.
WITH firsts AS (
    SELECT sensor_id, key, arg_min(val, seq) AS val
    FROM (SELECT DISTINCT sensor_id, seq, key, val FROM sensor_metadata)
    GROUP BY 1, 2
), txt AS (
    SELECT s.sensor_id,
        coalesce(max(val) FILTER (WHERE key = 'climate_KG'), 'Unknown') AS climate_KG,
        coalesce(max(val) FILTER (WHERE key = 'climate_insitu'), 'Unknown') AS climate_insitu,
        coalesce(max(val) FILTER (WHERE key = 'instrument'), 'Unknown') AS instrument,
        coalesce(max(val) FILTER (WHERE key = 'lc_2000'), 'Unknown') AS lc_2000,
        coalesce(max(val) FILTER (WHERE key = 'lc_2005'), 'Unknown') AS lc_2005,
        coalesce(max(val) FILTER (WHERE key = 'lc_2010'), 'Unknown') AS lc_2010,
        coalesce(max(val) FILTER (WHERE key = 'lc_insitu'), 'Unknown') AS lc_insitu,
        coalesce(max(val) FILTER (WHERE key = 'variable'), 'Unknown') AS variable,
        coalesce(max(val) FILTER (WHERE key = 'timerange_from'), 'Unknown') AS timerange_from,
        coalesce(max(val) FILTER (WHERE key = 'timerange_to'), 'Unknown') AS timerange_to,
        max(val) FILTER (WHERE key = 'clay_fraction') AS clay_fraction,
        max(val) FILTER (WHERE key = 'sand_fraction') AS sand_fraction,
        max(val) FILTER (WHERE key = 'silt_fraction') AS silt_fraction,
        max(val) FILTER (WHERE key = 'organic_carbon') AS organic_carbon,
        max(val) FILTER (WHERE key = 'saturation') AS saturation,
        max(val) FILTER (WHERE key = 'elevation') AS elevation
    FROM sensors s LEFT JOIN firsts f USING (sensor_id)
    GROUP BY 1
)
SELECT sensor_id, climate_KG, climate_insitu, instrument, lc_2000, lc_2005, lc_2010, lc_insitu, variable,
       timerange_from, timerange_to,
       CASE WHEN regexp_matches(trim(clay_fraction, E' \t\r\n'), '^[-+]?[0-9]+(\.[0-9]*)?$') THEN CAST(trim(clay_fraction, E' \t\r\n') AS DOUBLE) END AS clay_fraction,
       CASE WHEN regexp_matches(trim(sand_fraction, E' \t\r\n'), '^[-+]?[0-9]+(\.[0-9]*)?$') THEN CAST(trim(sand_fraction, E' \t\r\n') AS DOUBLE) END AS sand_fraction,
       CASE WHEN regexp_matches(trim(silt_fraction, E' \t\r\n'), '^[-+]?[0-9]+(\.[0-9]*)?$') THEN CAST(trim(silt_fraction, E' \t\r\n') AS DOUBLE) END AS silt_fraction,
       CASE WHEN regexp_matches(trim(organic_carbon, E' \t\r\n'), '^[-+]?[0-9]+(\.[0-9]*)?$') THEN CAST(trim(organic_carbon, E' \t\r\n') AS DOUBLE) END AS organic_carbon,
       CASE WHEN regexp_matches(trim(saturation, E' \t\r\n'), '^[-+]?[0-9]+(\.[0-9]*)?$') THEN CAST(trim(saturation, E' \t\r\n') AS DOUBLE) END AS saturation,
       CASE WHEN regexp_matches(trim(elevation, E' \t\r\n'), '^[-+]?[0-9]+(\.[0-9]*)?$') THEN CAST(trim(elevation, E' \t\r\n') AS DOUBLE) END AS elevation
FROM txt

-- Per exact coordinate of a network: first non-NULL attribute in sensor order, sensor count, WKT point.
SELECT continent, network, longitude, latitude,
       min(sensor_id) AS first_sensor_id, count(*) AS n_sensors,
       arg_min(station, sensor_id) FILTER (WHERE station IS NOT NULL) AS station,
       arg_min(sensor_name, sensor_id) FILTER (WHERE sensor_name IS NOT NULL) AS sensor_name,
       arg_min(elevation, sensor_id) FILTER (WHERE elevation IS NOT NULL) AS elevation,
       arg_min(depth_from, sensor_id) FILTER (WHERE depth_from IS NOT NULL) AS depth_from,
       arg_min(depth_to, sensor_id) FILTER (WHERE depth_to IS NOT NULL) AS depth_to,
       arg_min(clay_fraction, sensor_id) FILTER (WHERE clay_fraction IS NOT NULL) AS clay_fraction,
       arg_min(sand_fraction, sensor_id) FILTER (WHERE sand_fraction IS NOT NULL) AS sand_fraction,
       arg_min(silt_fraction, sensor_id) FILTER (WHERE silt_fraction IS NOT NULL) AS silt_fraction,
       arg_min(organic_carbon, sensor_id) FILTER (WHERE organic_carbon IS NOT NULL) AS organic_carbon,
       'POINT (' || regexp_replace(CAST(longitude AS VARCHAR), '\.0$', '') || ' '
                 || regexp_replace(CAST(latitude AS VARCHAR), '\.0$', '') || ')' AS geometry
FROM sensors
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY continent, network, longitude, latitude

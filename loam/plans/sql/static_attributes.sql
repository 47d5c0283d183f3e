-- The thirteen static columns per sensor, unchanged.
SELECT sensor_id, network, station, sensor_name, latitude, longitude, elevation, depth_from, depth_to,
       clay_fraction, sand_fraction, silt_fraction, organic_carbon
FROM sensors

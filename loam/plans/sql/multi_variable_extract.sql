-- Daily soil moisture, temperatures and precipitation per station: the average of its sensors' days.
WITH lines AS (
    SELECT DISTINCT sensor_id, replace(lower(trim(variable)), ' ', '_') AS variable, ts, value
    FROM readings WHERE NOT isnan(value) AND value NOT IN (-9999, -999)
), days AS (
    SELECT sensor_id, variable, CAST(ts AS DATE) AS date, CASE WHEN variable = 'precipitation' THEN sum(value) ELSE avg(value) END AS v
    FROM lines
    WHERE variable IN ('soil_temperature', 'air_temperature', 'precipitation') OR (variable = 'soil_moisture' AND value BETWEEN 0 AND 1)
    GROUP BY 1, 2, 3
)
SELECT continent, network, station, date,
       avg(v) FILTER (WHERE d.variable = 'soil_moisture') AS soil_moisture,
       avg(v) FILTER (WHERE d.variable = 'soil_temperature') AS soil_temperature,
       avg(v) FILTER (WHERE d.variable = 'air_temperature') AS air_temperature,
       avg(v) FILTER (WHERE d.variable = 'precipitation') AS precipitation,
       count(DISTINCT sensor_id) AS n_sensors
FROM days d JOIN sensors USING (sensor_id)
GROUP BY 1, 2, 3, 4

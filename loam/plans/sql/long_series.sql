-- Every non-missing unmasked daily mean of sensors in the sensor table, with identity and location.
WITH sm AS (
    SELECT DISTINCT sensor_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM readings
    WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture'
), d AS (
    SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS soil_moisture FROM sm GROUP BY 1, 2
)
SELECT d.sensor_id, s.network, s.station, d.date, d.soil_moisture, s.latitude, s.longitude
FROM d JOIN sensors s USING (sensor_id)
WHERE d.soil_moisture IS NOT NULL

-- One sensor's daily mean series in date order.
WITH sm AS (
    SELECT DISTINCT sensor_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM readings WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture' AND sensor_id = 1000000
), d AS (SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS soil_moisture FROM sm GROUP BY 1, 2)
SELECT d.sensor_id, d.date, d.soil_moisture FROM d JOIN sensors s USING (sensor_id)
WHERE d.soil_moisture IS NOT NULL ORDER BY d.date

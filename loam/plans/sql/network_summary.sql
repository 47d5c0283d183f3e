-- One overview row over the sensor summary joined to the sensors' elevation and depths.
WITH sm AS (
    SELECT DISTINCT s.continent, s.network, r.sensor_id FROM readings r JOIN sensors s ON s.sensor_id = r.sensor_id
    WHERE replace(lower(trim(r.variable)), ' ', '_') = 'soil_moisture'
), spans AS (
    SELECT s.continent, s.network, min(CAST(ts AS DATE)) AS d0, max(CAST(ts AS DATE)) AS d1
    FROM readings r JOIN sensors s ON s.sensor_id = r.sensor_id
    WHERE replace(lower(trim(r.variable)), ' ', '_') = 'soil_moisture' GROUP BY 1, 2
), daily AS (
    SELECT sensor_id, CAST(ts AS DATE) AS date, avg(CASE WHEN isnan(value) THEN NULL ELSE value END) AS mean
    FROM (SELECT DISTINCT sensor_id, ts, value FROM readings
          WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture') GROUP BY 1, 2
), per AS (
    SELECT m.continent, m.network, m.sensor_id,
           avg(CASE WHEN d.mean BETWEEN 0 AND 1 AND d.mean NOT IN (-9999, -999) THEN d.mean END) AS sm_mean
    FROM sm m JOIN spans sp USING (continent, network)
    LEFT JOIN daily d ON d.sensor_id = m.sensor_id AND d.date BETWEEN sp.d0 AND sp.d1
    GROUP BY 1, 2, 3
), s AS (
    SELECT p.*, x.station, x.latitude, x.longitude, x.elevation, x.depth_from, x.depth_to
    FROM per p JOIN sensors x ON x.sensor_id = p.sensor_id AND x.continent = p.continent AND x.network = p.network
)
SELECT count(DISTINCT (continent, network)) AS networks, count(DISTINCT (continent, network, station)) AS stations,
       count(*) AS sensors, min(latitude) AS lat_min, max(latitude) AS lat_max,
       min(longitude) AS lon_min, max(longitude) AS lon_max, min(elevation) AS elev_min, max(elevation) AS elev_max,
       min(depth_from) AS depth_min, max(depth_to) AS depth_max, min(sm_mean) AS sm_mean_min, max(sm_mean) AS sm_mean_max
FROM s

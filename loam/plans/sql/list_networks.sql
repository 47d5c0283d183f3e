-- Distinct networks per continent with sensor and stored row counts, any variable.
SELECT continent, network, count(DISTINCT sensor_id) AS sensors, count(*) AS rows
FROM readings GROUP BY 1, 2

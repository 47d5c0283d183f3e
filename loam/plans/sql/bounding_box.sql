-- Coordinate box and site count of each network.
WITH sites AS (
    SELECT DISTINCT continent, network, longitude, latitude FROM sensors
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT continent, network, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon, count(*) AS n_sites
FROM sites GROUP BY 1, 2

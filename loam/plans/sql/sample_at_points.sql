-- Optical values at the 2^-13 degree cell under each site, for every scene within 250 m of it.
WITH sites AS (
    SELECT DISTINCT continent, network, longitude, latitude FROM sensors
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), sc AS (
    SELECT DISTINCT scene_id, time_start, min_lon, min_lat, max_lon, max_lat FROM optical_scenes
), near AS (
    SELECT s.*, sc.scene_id, sc.time_start FROM sites s CROSS JOIN sc
    WHERE (s.latitude BETWEEN sc.min_lat AND sc.max_lat AND s.longitude BETWEEN sc.min_lon AND sc.max_lon)
       OR 2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
            pow(sin(radians(least(greatest(s.latitude, sc.min_lat), sc.max_lat) - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(least(greatest(s.latitude, sc.min_lat), sc.max_lat)))
              * pow(sin(radians(least(greatest(s.longitude, sc.min_lon), sc.max_lon) - s.longitude) / 2), 2))))) <= 250
), p AS (
    SELECT scene_id, px, py,
           CASE WHEN coalesce((QA60 & 3072) <> 0, false) THEN NULL ELSE B3 END AS B3,
           CASE WHEN coalesce((QA60 & 3072) <> 0, false) THEN NULL ELSE B4 END AS B4,
           CASE WHEN coalesce((QA60 & 3072) <> 0, false) THEN NULL ELSE B8 END AS B8,
           CASE WHEN coalesce((QA60 & 3072) <> 0, false) THEN NULL ELSE B11 END AS B11,
           CASE WHEN coalesce((QA60 & 3072) <> 0, false) THEN NULL ELSE B12 END AS B12
    FROM (SELECT DISTINCT * FROM optical_pixels)
)
SELECT n.continent, n.network, n.longitude, n.latitude, n.scene_id, n.time_start,
       CAST(n.time_start AS DATE) AS date,
       CASE WHEN B8 >= 0 AND B4 >= 0 AND B8 + B4 <> 0 THEN (B8 - B4)::DOUBLE / (B8 + B4) END AS NDVI,
       CASE WHEN B3 >= 0 AND B8 >= 0 AND B3 + B8 <> 0 THEN (B3 - B8)::DOUBLE / (B3 + B8) END AS NDWI,
       CASE WHEN B8 >= 0 AND B12 >= 0 AND B8 + B12 <> 0 THEN (B8 - B12)::DOUBLE / (B8 + B12) END AS NBR,
       CASE WHEN B11 >= 0 AND B8 > 0 THEN B11::DOUBLE / B8 END AS MSI,
       B4, B8
FROM near n JOIN p ON p.scene_id = n.scene_id
  AND p.px = CAST(floor((n.longitude + 180) / 0.0001220703125) AS BIGINT)
  AND p.py = CAST(floor((n.latitude + 90) / 0.0001220703125) AS BIGINT)

-- Per network, the first (time_start, scene_id) filtered optical scene overlapping its box.
WITH boxes AS (
    SELECT continent, network, min(latitude) AS a0, max(latitude) AS a1, min(longitude) AS o0, max(longitude) AS o1
    FROM sensors WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
), sc AS (
    SELECT DISTINCT scene_id, time_start, min_lon, min_lat, max_lon, max_lat FROM optical_scenes
    WHERE time_start >= TIMESTAMPTZ '2016-06-01 00:00:00+00' AND time_start < TIMESTAMPTZ '2025-06-14 00:00:00+00'
      AND cloudy_pixel_percentage < 20
), pairs AS (
    SELECT b.continent, b.network, sc.scene_id, sc.time_start,
           row_number() OVER (PARTITION BY b.continent, b.network ORDER BY sc.time_start, sc.scene_id) AS rn
    FROM boxes b JOIN sc ON sc.min_lon <= b.o1 AND sc.max_lon >= b.o0 AND sc.min_lat <= b.a1 AND sc.max_lat >= b.a0
)
SELECT continent, network, scene_id, time_start, CAST(time_start AS DATE) AS date FROM pairs WHERE rn = 1

-- Per site, optical variable and UTC date: the value of the last clear scene within 250 m.
WITH sites AS (
    SELECT continent, network, longitude, latitude,
           arg_min(station, sensor_id) FILTER (WHERE station IS NOT NULL) AS station
    FROM sensors WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3, 4
), sc AS (
    SELECT DISTINCT scene_id, time_start, min_lon, min_lat, max_lon, max_lat FROM optical_scenes
    WHERE time_start >= TIMESTAMPTZ '2016-06-01 00:00:00+00' AND time_start < TIMESTAMPTZ '2025-06-14 00:00:00+00'
      AND cloudy_pixel_percentage < 20
), near AS (
    SELECT s.*, sc.scene_id, sc.time_start FROM sites s CROSS JOIN sc
    WHERE (s.latitude BETWEEN sc.min_lat AND sc.max_lat AND s.longitude BETWEEN sc.min_lon AND sc.max_lon)
       OR 2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
            pow(sin(radians(least(greatest(s.latitude, sc.min_lat), sc.max_lat) - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(least(greatest(s.latitude, sc.min_lat), sc.max_lat)))
              * pow(sin(radians(least(greatest(s.longitude, sc.min_lon), sc.max_lon) - s.longitude) / 2), 2))))) <= 250
), p AS (
    SELECT scene_id, px, py, coalesce((QA60 & 3072) <> 0, false) AS m, B2, B3, B4, B5, B6, B7, B8, B11, B12
    FROM (SELECT DISTINCT * FROM optical_pixels)
), v AS (
    SELECT n.continent, n.network, n.station, n.longitude, n.latitude, n.scene_id, n.time_start,
           CAST(n.time_start AS DATE) AS date,
           CASE WHEN m THEN NULL ELSE B2 END AS B2, CASE WHEN m THEN NULL ELSE B3 END AS B3,
           CASE WHEN m THEN NULL ELSE B4 END AS B4, CASE WHEN m THEN NULL ELSE B5 END AS B5,
           CASE WHEN m THEN NULL ELSE B6 END AS B6, CASE WHEN m THEN NULL ELSE B7 END AS B7,
           CASE WHEN m THEN NULL ELSE B8 END AS B8, CASE WHEN m THEN NULL ELSE B11 END AS B11,
           CASE WHEN m THEN NULL ELSE B12 END AS B12
    FROM near n JOIN p ON p.scene_id = n.scene_id
      AND p.px = CAST(floor((n.longitude + 180) / 0.0001220703125) AS BIGINT)
      AND p.py = CAST(floor((n.latitude + 90) / 0.0001220703125) AS BIGINT)
), x AS (
    SELECT *,
        CASE WHEN B8 >= 0 AND B4 >= 0 AND B8 + B4 <> 0 THEN (B8 - B4)::DOUBLE / (B8 + B4) END AS NDVI,
        CASE WHEN B3 >= 0 AND B8 >= 0 AND B3 + B8 <> 0 THEN (B3 - B8)::DOUBLE / (B3 + B8) END AS NDWI,
        CASE WHEN B8 >= 0 AND B12 >= 0 AND B8 + B12 <> 0 THEN (B8 - B12)::DOUBLE / (B8 + B12) END AS NBR,
        CASE WHEN B11 >= 0 AND B8 > 0 THEN B11::DOUBLE / B8 END AS MSI
    FROM v
), l AS (
    SELECT continent, network, station, longitude, latitude, date, time_start, scene_id, variable, value
    FROM (UNPIVOT (SELECT continent, network, station, longitude, latitude, date, time_start, scene_id,
                          NDVI, NDWI, NBR, MSI, B2::DOUBLE AS B2, B3::DOUBLE AS B3, B4::DOUBLE AS B4,
                          B5::DOUBLE AS B5, B6::DOUBLE AS B6, B7::DOUBLE AS B7, B8::DOUBLE AS B8,
                          B11::DOUBLE AS B11, B12::DOUBLE AS B12 FROM x)
          ON NDVI, NDWI, NBR, MSI, B2, B3, B4, B5, B6, B7, B8, B11, B12 INTO NAME variable VALUE value)
)
SELECT continent, network, station, longitude, latitude, variable, date,
       arg_max(value, (time_start, scene_id)) AS value
FROM l GROUP BY continent, network, station, longitude, latitude, variable, date

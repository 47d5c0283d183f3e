-- Every site on every date of its network's union per variable; one undated row when the union is empty.
WITH opt AS (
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
), rad AS (
WITH bs AS (
WITH sites AS (
    SELECT DISTINCT continent, network, longitude, latitude FROM sensors
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), sc AS (
    SELECT DISTINCT scene_id, time_start, min_lon, min_lat, max_lon, max_lat FROM radar_scenes
    WHERE time_start >= TIMESTAMPTZ '2016-06-01 00:00:00+00' AND time_start < TIMESTAMPTZ '2025-06-14 00:00:00+00'
      AND instrument_mode = 'IW' AND list_contains(polarisations, 'VV') AND list_contains(polarisations, 'VH')
), near AS (
    SELECT s.*, sc.scene_id, sc.time_start FROM sites s CROSS JOIN sc
    WHERE (s.latitude BETWEEN sc.min_lat AND sc.max_lat AND s.longitude BETWEEN sc.min_lon AND sc.max_lon)
       OR 2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
            pow(sin(radians(least(greatest(s.latitude, sc.min_lat), sc.max_lat) - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(least(greatest(s.latitude, sc.min_lat), sc.max_lat)))
              * pow(sin(radians(least(greatest(s.longitude, sc.min_lon), sc.max_lon) - s.longitude) / 2), 2))))) <= 250
), dn AS (
    SELECT c.px, c.py, (e.elevation - w.elevation) / 60.0 AS gx, (nn.elevation - s.elevation) / 60.0 AS gy
    FROM dem c
    LEFT JOIN dem e ON e.px = c.px + 1 AND e.py = c.py
    LEFT JOIN dem w ON w.px = c.px - 1 AND w.py = c.py
    LEFT JOIN dem nn ON nn.px = c.px AND nn.py = c.py + 1
    LEFT JOIN dem s ON s.px = c.px AND s.py = c.py - 1
), terr AS (
    SELECT px, py, degrees(atan(sqrt(gx * gx + gy * gy))) AS slope,
           CASE WHEN gx = 0 AND gy = 0 THEN 0.0
                ELSE CASE WHEN degrees(atan2(-gx, -gy)) < 0 THEN degrees(atan2(-gx, -gy)) + 360
                          ELSE degrees(atan2(-gx, -gy)) END END AS aspect
    FROM dn
), an AS (
    SELECT c.scene_id, (e.angle - w.angle) AS gx, (nn.angle - s.angle) AS gy
    FROM angle_grid c
    LEFT JOIN angle_grid e ON e.scene_id = c.scene_id AND e.px = c.px + 1 AND e.py = c.py
    LEFT JOIN angle_grid w ON w.scene_id = c.scene_id AND w.px = c.px - 1 AND w.py = c.py
    LEFT JOIN angle_grid nn ON nn.scene_id = c.scene_id AND nn.px = c.px AND nn.py = c.py + 1
    LEFT JOIN angle_grid s ON s.scene_id = c.scene_id AND s.px = c.px AND s.py = c.py - 1
), look AS (
    SELECT scene_id, avg(CASE WHEN gx = 0 AND gy = 0 THEN 0.0
                              ELSE CASE WHEN degrees(atan2(-gx, -gy)) < 0 THEN degrees(atan2(-gx, -gy)) + 360
                                        ELSE degrees(atan2(-gx, -gy)) END END) AS phi_i
    FROM an GROUP BY 1
), base AS (
    SELECT n.continent, n.network, n.longitude, n.latitude, n.scene_id, CAST(n.time_start AS DATE) AS date,
           pow(10.0, p.VV / 10.0) AS vv0, pow(10.0, p.VH / 10.0) AS vh0, p.angle AS theta,
           t.slope, t.aspect, l.phi_i
    FROM near n
    JOIN (SELECT DISTINCT * FROM radar_pixels) p ON p.scene_id = n.scene_id
      AND p.px = CAST(floor((n.longitude + 180) / 0.0001220703125) AS BIGINT)
      AND p.py = CAST(floor((n.latitude + 90) / 0.0001220703125) AS BIGINT)
    LEFT JOIN terr t ON t.px = CAST(floor((n.longitude + 180) / 0.000244140625) AS BIGINT)
                    AND t.py = CAST(floor((n.latitude + 90) / 0.000244140625) AS BIGINT)
    LEFT JOIN look l ON l.scene_id = n.scene_id
), lia AS (
    SELECT *, CASE WHEN c IS NOT NULL THEN degrees(acos(greatest(-1.0, least(1.0, c)))) END AS lia
    FROM (SELECT *, cos(atan(tan(radians(slope)) * sin(radians(phi_i - aspect))))
                    * cos(radians(theta) - atan(tan(radians(slope)) * cos(radians(phi_i - aspect)))) AS c
          FROM base)
), g AS (
    SELECT *, CASE WHEN cos(radians(lia)) <> 0 THEN vv0 / cos(radians(lia)) END AS vv_g,
              CASE WHEN cos(radians(lia)) <> 0 THEN vh0 / cos(radians(lia)) END AS vh_g
    FROM lia
)
SELECT continent, network, longitude, latitude, scene_id, date,
       vv0 AS VV_sigma0, vh0 AS VH_sigma0, lia AS local_incidence_angle,
       vv_g AS VV_gamma0, vh_g AS VH_gamma0,
       CASE WHEN cos(radians(lia)) <> 0 THEN vv_g * pow(cos(radians(35.0)), 2) / pow(cos(radians(lia)), 2) END AS VV_gamma0_norm,
       CASE WHEN cos(radians(lia)) <> 0 THEN vh_g * pow(cos(radians(35.0)), 2) / pow(cos(radians(lia)), 2) END AS VH_gamma0_norm,
       CASE WHEN cos(radians(lia)) <> 0 AND vv0 <> 0
                 AND vh0 / vv0 * pow(cos(radians(35.0)), 2) / pow(cos(radians(lia)), 2) > 0
            THEN 10 * log10(vh0 / vv0 * pow(cos(radians(35.0)), 2) / pow(cos(radians(lia)), 2)) END AS VH_VV_ratio_norm_dB
FROM g
), sc AS (SELECT DISTINCT scene_id, time_start FROM radar_scenes),
px AS (SELECT DISTINCT * FROM radar_pixels),
st AS (
    SELECT continent, network, longitude, latitude,
           arg_min(station, sensor_id) FILTER (WHERE station IS NOT NULL) AS station
    FROM sensors WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3, 4
), x AS (
    SELECT b.*, sc.time_start, p.VV, p.VH, st.station
    FROM bs b JOIN sc USING (scene_id) JOIN st USING (continent, network, longitude, latitude)
    JOIN px p ON p.scene_id = b.scene_id
      AND p.px = CAST(floor((b.longitude + 180) / 0.0001220703125) AS BIGINT)
      AND p.py = CAST(floor((b.latitude + 90) / 0.0001220703125) AS BIGINT)
), l AS (
    UNPIVOT (SELECT continent, network, station, longitude, latitude, date, time_start, scene_id,
                    VV, VH, VV AS VV_sigma0_dB, VH AS VH_sigma0_dB, VV_sigma0, VH_sigma0, VV_gamma0, VH_gamma0,
                    VV_gamma0_norm, VH_gamma0_norm, VH_VV_ratio_norm_dB, local_incidence_angle FROM x)
    ON VV, VH, VV_sigma0_dB, VH_sigma0_dB, VV_sigma0, VH_sigma0, VV_gamma0, VH_gamma0, VV_gamma0_norm,
       VH_gamma0_norm, VH_VV_ratio_norm_dB, local_incidence_angle INTO NAME variable VALUE value
)
SELECT continent, network, station, longitude, latitude, variable, date, arg_max(value, (time_start, scene_id)) AS value
FROM l GROUP BY continent, network, station, longitude, latitude, variable, date
), ser AS (SELECT * FROM opt UNION ALL SELECT * FROM rad),
dates AS (SELECT DISTINCT continent, network, variable, date FROM ser),
st AS (
    SELECT continent, network, longitude, latitude,
           arg_min(station, sensor_id) FILTER (WHERE station IS NOT NULL) AS station
    FROM sensors WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3, 4
), sv AS (SELECT st.*, v.variable FROM st, (VALUES ('NDVI'), ('NDWI'), ('NBR'), ('MSI'), ('B2'), ('B3'), ('B4'), ('B5'), ('B6'), ('B7'), ('B8'), ('B11'), ('B12'), ('VV'), ('VH'), ('VV_sigma0_dB'), ('VH_sigma0_dB'), ('VV_sigma0'), ('VH_sigma0'), ('VV_gamma0'), ('VH_gamma0'), ('VV_gamma0_norm'), ('VH_gamma0_norm'), ('VH_VV_ratio_norm_dB'), ('local_incidence_angle')) AS v(variable)),
aligned AS (
    SELECT sv.continent, sv.network, sv.station, sv.longitude, sv.latitude, sv.variable, d.date, s.value
    FROM sv LEFT JOIN dates d USING (continent, network, variable)
    LEFT JOIN ser s ON s.continent = sv.continent AND s.network = sv.network AND s.longitude = sv.longitude
                   AND s.latitude = sv.latitude AND s.variable = sv.variable AND s.date = d.date
)
SELECT * FROM aligned

-- Slope and aspect (degrees) of each elevation cell from its four neighbours, 30 m cells.
WITH n AS (
    SELECT c.px, c.py,
           (e.elevation - w.elevation) / 60.0 AS gx,
           (nn.elevation - s.elevation) / 60.0 AS gy
    FROM dem c
    LEFT JOIN dem e ON e.px = c.px + 1 AND e.py = c.py
    LEFT JOIN dem w ON w.px = c.px - 1 AND w.py = c.py
    LEFT JOIN dem nn ON nn.px = c.px AND nn.py = c.py + 1
    LEFT JOIN dem s ON s.px = c.px AND s.py = c.py - 1
)
SELECT px, py, degrees(atan(sqrt(gx * gx + gy * gy))) AS slope,
       CASE WHEN gx = 0 AND gy = 0 THEN 0.0
            ELSE CASE WHEN degrees(atan2(-gx, -gy)) < 0 THEN degrees(atan2(-gx, -gy)) + 360
                      ELSE degrees(atan2(-gx, -gy)) END END AS aspect
FROM n

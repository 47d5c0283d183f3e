-- Per radar scene, the arithmetic mean aspect of its incidence-angle field.
WITH n AS (
    SELECT c.scene_id, (e.angle - w.angle) AS gx, (nn.angle - s.angle) AS gy
    FROM angle_grid c
    LEFT JOIN angle_grid e ON e.scene_id = c.scene_id AND e.px = c.px + 1 AND e.py = c.py
    LEFT JOIN angle_grid w ON w.scene_id = c.scene_id AND w.px = c.px - 1 AND w.py = c.py
    LEFT JOIN angle_grid nn ON nn.scene_id = c.scene_id AND nn.px = c.px AND nn.py = c.py + 1
    LEFT JOIN angle_grid s ON s.scene_id = c.scene_id AND s.px = c.px AND s.py = c.py - 1
), a AS (
    SELECT scene_id,
           CASE WHEN gx = 0 AND gy = 0 THEN 0.0
                ELSE CASE WHEN degrees(atan2(-gx, -gy)) < 0 THEN degrees(atan2(-gx, -gy)) + 360
                          ELSE degrees(atan2(-gx, -gy)) END END AS aspect
    FROM n
)
SELECT scene_id, avg(aspect) AS look_direction, count(aspect) AS n_cells FROM a GROUP BY 1

-- A WKT point per sensor with both coordinates.
SELECT sensor_id, longitude AS x, latitude AS y,
       'POINT (' || regexp_replace(CAST(longitude AS VARCHAR), '\.0$', '') || ' '
                 || regexp_replace(CAST(latitude AS VARCHAR), '\.0$', '') || ')' AS wkt
FROM sensors
WHERE latitude IS NOT NULL AND longitude IS NOT NULL

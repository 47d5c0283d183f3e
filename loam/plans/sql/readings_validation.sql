-- Every reading line labelled with its first issue, numbered among identical deliveries.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, ts, value, received_at) AS occurrence FROM readings
), d AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, variable, ts, value ORDER BY received_at, occurrence) AS rnk
    FROM r
)
SELECT d.sensor_id, d.ts, d.value, d.received_at, CAST(d.occurrence AS INTEGER) AS occurrence,
       CASE WHEN rnk > 1 THEN 'duplicate'
            WHEN s.sensor_id IS NULL THEN 'unknown_sensor'
            WHEN d.value IS NULL OR isnan(d.value) THEN 'missing'
            WHEN d.value IN (-9999, -999) THEN 'sentinel'
            WHEN replace(lower(trim(d.variable)), ' ', '_') = 'soil_moisture' AND NOT (d.value BETWEEN 0 AND 1) THEN 'out_of_range'
            ELSE 'ok' END AS issue,
       epoch_us(d.received_at) - epoch_us(d.ts) > 86400000000 AS late
FROM d LEFT JOIN (SELECT DISTINCT sensor_id FROM sensors) s ON s.sensor_id = d.sensor_id

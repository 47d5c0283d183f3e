-- The valid soil-moisture reading nearest to each radar overpass of a sensor, at most an hour away.
WITH scenes AS (
    SELECT DISTINCT scene_id, time_start FROM radar_scenes
    WHERE time_start >= TIMESTAMPTZ '2016-06-01 00:00:00+00' AND time_start < TIMESTAMPTZ '2025-06-14 00:00:00+00'
      AND instrument_mode = 'IW' AND list_contains(polarisations, 'VV') AND list_contains(polarisations, 'VH')
), passes AS (
    SELECT DISTINCT sensor_id, scene_id, time_start, VV, VH
    FROM sensors JOIN radar_pixels ON px = floor((longitude + 180) * 8192) AND py = floor((latitude + 90) * 8192) JOIN scenes USING (scene_id)
    WHERE VV IS NOT NULL
), near AS (
    SELECT p.*, ts, value, epoch_us(ts) - epoch_us(time_start) AS gap
    FROM passes p JOIN readings r USING (sensor_id)
    WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture' AND value BETWEEN 0 AND 1
      AND abs(epoch_us(ts) - epoch_us(time_start)) <= 3600000000
)
SELECT sensor_id, scene_id, time_start, ts, gap / 1e6 AS gap_seconds, value, VV, VH
FROM near
QUALIFY row_number() OVER (PARTITION BY sensor_id, scene_id ORDER BY abs(gap), ts, value) = 1

-- Distinct IW, descending, 10 m radar scenes in the window.
SELECT DISTINCT scene_id, time_start
FROM radar_scenes
WHERE time_start >= TIMESTAMPTZ '2016-06-01 00:00:00+00' AND time_start < TIMESTAMPTZ '2025-06-14 00:00:00+00'
  AND instrument_mode = 'IW' AND orbit_pass = 'DESCENDING' AND resolution_meters = 10

-- Distinct IW radar scenes in the window that carry both VV and VH.
SELECT DISTINCT scene_id, time_start, orbit_pass, relative_orbit
FROM radar_scenes
WHERE time_start >= TIMESTAMPTZ '2016-06-01 00:00:00+00' AND time_start < TIMESTAMPTZ '2025-06-14 00:00:00+00'
  AND instrument_mode = 'IW' AND list_contains(polarisations, 'VV') AND list_contains(polarisations, 'VH')

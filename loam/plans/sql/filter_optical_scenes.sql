-- Distinct optical scenes in [2016-06-01, 2025-06-14) UTC with cloud cover strictly below 20 %.
SELECT DISTINCT scene_id, time_start, cloudy_pixel_percentage, tile
FROM optical_scenes
WHERE time_start >= TIMESTAMPTZ '2016-06-01 00:00:00+00' AND time_start < TIMESTAMPTZ '2025-06-14 00:00:00+00'
  AND cloudy_pixel_percentage < 20

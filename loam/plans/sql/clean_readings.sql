-- One usable value per soil-moisture sensor and time; sensors whose median is above 1 report in percent.
WITH usable AS (
    SELECT sensor_id, ts, value, received_at
    FROM readings
    WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture' AND value IS NOT NULL AND NOT isnan(value) AND value NOT IN (-9999, -999)
      AND len(list_filter(string_split(coalesce(quality_flag, ''), ','), lambda c: upper(trim(c)) NOT IN ('', 'G'))) = 0
), units AS (
    SELECT sensor_id, median(value) > 1 AS in_percent
    FROM (SELECT DISTINCT sensor_id, ts, value FROM usable) GROUP BY 1
), fractions AS (
    SELECT sensor_id, ts, received_at, CASE WHEN in_percent THEN value / 100 ELSE value END AS value, in_percent
    FROM usable JOIN units USING (sensor_id)
)
SELECT sensor_id, ts, value, in_percent
FROM fractions WHERE value BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY received_at DESC, value DESC) = 1

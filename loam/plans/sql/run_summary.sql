-- Status of each daily-extraction unit plus totals per continent and overall.
WITH nets AS (SELECT DISTINCT continent, network FROM readings),
soil AS (
    SELECT DISTINCT continent, network FROM readings WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture'
), units AS (
    SELECT n.continent, n.network, s.statistic,
           CASE WHEN EXISTS (SELECT 1 FROM completed_units c WHERE c.job = 'daily_extract' AND c.continent = n.continent
                             AND c.network = n.network AND c.unit = s.statistic) THEN 'skipped'
                WHEN EXISTS (SELECT 1 FROM soil WHERE soil.continent = n.continent AND soil.network = n.network) THEN 'success'
                ELSE 'failed' END AS status
    FROM nets n, (VALUES ('mean'), ('max'), ('min'), ('std'), ('median')) AS s(statistic)
)
SELECT 'unit' AS level, continent, network, statistic, status,
       CAST(status = 'success' AS BIGINT) AS n_success, CAST(status = 'skipped' AS BIGINT) AS n_skipped,
       CAST(status = 'failed' AS BIGINT) AS n_failed
FROM units
UNION ALL
SELECT 'continent', continent, NULL, NULL, NULL, count(*) FILTER (WHERE status = 'success'),
       count(*) FILTER (WHERE status = 'skipped'), count(*) FILTER (WHERE status = 'failed')
FROM units GROUP BY continent
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, count(*) FILTER (WHERE status = 'success'),
       count(*) FILTER (WHERE status = 'skipped'), count(*) FILTER (WHERE status = 'failed')
FROM units

-- Daily-extraction units (network x statistic) not yet in the ledger.
WITH nets AS (
    SELECT DISTINCT continent, network FROM readings
    WHERE replace(lower(trim(variable)), ' ', '_') = 'soil_moisture'
), wanted AS (
    SELECT 'daily_extract' AS job, continent, network, unit
    FROM nets, (VALUES ('mean'), ('max'), ('min'), ('std'), ('median')) AS s(unit)
)
SELECT * FROM wanted w
WHERE NOT EXISTS (
    SELECT 1 FROM completed_units c
    WHERE c.job = w.job AND c.continent = w.continent AND c.network = w.network AND c.unit = w.unit
)

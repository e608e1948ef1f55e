-- uses: preprocessed_cells
WITH clean AS (
    SELECT
        trim(make, ' ') AS make, trim(model, ' ') AS model, postal_code,
        try_cast(electric_range AS INT) AS electric_range
    FROM preprocessed_cells
    WHERE NOT list_contains([cell.misfit FOR cell IN cells], true)
        AND try_cast(model_year AS INT) BETWEEN 2000 AND 2023 AND state <> ''
        AND trim(make, ' ') <> '' AND trim(model, ' ') <> '' AND trim(county, ' ') <> '' AND trim(city, ' ') <> ''
        AND regexp_matches(electric_vehicle_type, 'battery|plug-in', 'i')
), spelled AS (
    SELECT *, min(make) OVER (PARTITION BY upper(make), upper(model)) AS shown FROM clean
)
SELECT
    min(shown) AS make, count(*) AS registrations, trunc(avg(electric_range))::BIGINT AS avg_electric_range,
    max(electric_range) AS max_electric_range
FROM spelled
WHERE postal_code IS NOT NULL
GROUP BY upper(shown)

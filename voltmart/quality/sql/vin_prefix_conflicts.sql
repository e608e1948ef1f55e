-- uses: fact_rows
SELECT
    vin, make, model, model_year, count(*) AS registrations,
    (sum(count(*)) OVER (PARTITION BY vin))::BIGINT AS vin_rows,
    row_number() OVER (PARTITION BY vin ORDER BY count(*) DESC, make, model, model_year) = 1 AS is_majority
FROM fact_rows
WHERE vin IS NOT NULL
GROUP BY vin, make, model, model_year
QUALIFY count(*) OVER (PARTITION BY vin) > 1

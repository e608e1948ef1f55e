-- uses: fact_rows
SELECT
    dol_vehicle_id, count(*) AS fact_rows, count(DISTINCT (make, model, model_year)) AS distinct_models,
    count(DISTINCT (city, county, state, postal_code)) AS distinct_locations
FROM fact_rows
WHERE dol_vehicle_id IS NOT NULL
GROUP BY dol_vehicle_id
HAVING count(*) > 1

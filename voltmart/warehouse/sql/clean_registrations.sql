-- The clean table without its row ids, which may come in any order.
SELECT
    vin, trim(county, ' ') AS county, trim(city, ' ') AS city, trim(state, ' ') AS state, postal_code,
    model_year, model_year * 10000 + 101 AS model_year_date_key,
    trim(make, ' ') AS make, trim(model, ' ') AS model,
    if(electric_vehicle_type ILIKE '%battery%',
        'Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)') AS electric_vehicle_type,
    trim(cafv_eligibility, ' ') AS cafv_eligibility, electric_range, base_msrp,
    trim(legislative_district, ' ') AS legislative_district, dol_vehicle_id,
    coalesce(trim(electric_utility, ' '), '') AS electric_utility_clean
FROM staged_registrations
WHERE model_year BETWEEN 2000 AND 2023 AND state IS NOT NULL
    AND trim(make, ' ') <> '' AND trim(model, ' ') <> '' AND trim(county, ' ') <> '' AND trim(city, ' ') <> ''
    AND regexp_matches(electric_vehicle_type, 'battery|plug-in', 'i')

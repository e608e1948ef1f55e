-- uses: judged_load_lines
SELECT
    file_name, cell[1] AS vin, cell[2] AS county, cell[3] AS city, cell[4] AS state,
    try_cast(cell[5] AS INT) AS postal_code, try_cast(cell[6] AS INT) AS model_year, cell[7] AS make,
    cell[8] AS model, cell[9] AS electric_vehicle_type, cell[10] AS cafv_eligibility,
    try_cast(cell[11] AS INT) AS electric_range, try_cast(cell[12] AS INT) AS base_msrp,
    cell[13] AS legislative_district, try_cast(cell[14] AS BIGINT) AS dol_vehicle_id,
    cell[15] AS electric_utility
FROM judged_load_lines
WHERE reason IS NULL

WITH cells AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN COLUMNS(*) END
    FROM raw_registrations
)
SELECT
    vin, coalesce(county, '') AS county, coalesce(city, '') AS city, coalesce(state, '') AS state,
    postal_code, model_year, coalesce(make, '') AS make, coalesce(model, '') AS model,
    electric_vehicle_type, cafv_eligibility, electric_range, base_msrp,
    CASE WHEN regexp_full_match(legislative_district, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN split_part(trim(legislative_district), '.', 1)::HUGEINT::VARCHAR
        ELSE ''
    END AS legislative_district,
    dol_vehicle_id,
    coalesce(regexp_replace(
        regexp_extract(electric_utility, '^[^|,]*'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    ), '') AS electric_utility
FROM cells

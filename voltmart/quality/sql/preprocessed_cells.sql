-- uses: preprocess_raw_extract
-- Preprocessed rows with a verdict on each cell. A number's limit is its bits, a text's its characters.
SELECT *, [
    {'name': c[1], 'value': nullif(c[2], ''), 'misfit': coalesce(c[2] <> '' AND CASE
        WHEN c[3] = 'text' THEN length(c[2]) > c[4]
        ELSE NOT regexp_full_match(c[2], ' *[+-]?[0-9]+ *') OR try_cast(c[2] AS BIGINT) IS NULL
            OR c[4] = 32 AND try_cast(c[2] AS INT) IS NULL
    END, false)}
    FOR c IN [
        ('vin', vin, 'text', 10), ('county', county, 'text', 100), ('city', city, 'text', 100),
        ('state', state, 'text', 5), ('postal_code', postal_code, 'number', 32),
        ('model_year', model_year, 'number', 32), ('make', make, 'text', 100), ('model', model, 'text', 100),
        ('electric_vehicle_type', electric_vehicle_type, 'text', 100),
        ('cafv_eligibility', cafv_eligibility, 'text', 100), ('electric_range', electric_range, 'number', 32),
        ('base_msrp', base_msrp, 'number', 32), ('legislative_district', legislative_district, 'text', 10),
        ('dol_vehicle_id', dol_vehicle_id, 'number', 64), ('electric_utility', electric_utility, 'text', 300)
    ]
] AS cells
FROM preprocess_raw_extract

-- uses: stored_members
WITH arrivals AS (
    SELECT DISTINCT
        change_id, dol_vehicle_id, model_year, postal_code, electric_vehicle_type,
        upper(trim(COLUMNS(['make', 'model', 'city', 'county', 'state', 'electric_utility']), ' '))
    FROM registration_changes
    WHERE change_kind <> 'cancel'
)
SELECT
    change_id, dol_vehicle_id, v.member_key AS vehicle_key, l.member_key AS location_key,
    u.member_key AS utility_key, if(electric_vehicle_type ILIKE '%battery%', 1, 2) AS ev_type_key,
    model_year * 10000 + 101 AS date_key, list_count([vehicle_key, location_key, utility_key]) < 3 AS parked
FROM arrivals
LEFT JOIN stored_members v ON v.member = ['VEHICLE', make, model]
LEFT JOIN stored_members l ON l.member = ['LOCATION', city, county, state, postal_code::VARCHAR]
LEFT JOIN stored_members u ON u.member = ['UTILITY', coalesce(nullif(electric_utility, ''), 'UNKNOWN')]
WHERE model_year BETWEEN 2000 AND 2023 AND state IS NOT NULL AND postal_code IS NOT NULL
    AND make <> '' AND model <> '' AND county <> '' AND city <> ''
    AND regexp_matches(electric_vehicle_type, 'battery|plug-in', 'i')

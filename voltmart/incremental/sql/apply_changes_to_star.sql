-- uses: stored_members
-- The resulting facts, with null in place of every key that is newly given out.
WITH latest AS (
    SELECT * FROM registration_changes
    WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at DESC, change_id DESC) = 1
), records AS (
    SELECT
        change_id, dol_vehicle_id, model_year, postal_code, electric_vehicle_type, electric_range, base_msrp,
        trim(legislative_district, ' ') AS legislative_district,
        upper(trim(COLUMNS(['make', 'model', 'city', 'county', 'state', 'electric_utility', 'cafv_eligibility']), ' '))
    FROM latest
    WHERE change_kind <> 'cancel'
)
SELECT *, NULL::INT AS new_members, NULL::BIGINT AS change_id FROM stored_facts ANTI JOIN latest USING (dol_vehicle_id)
UNION ALL
SELECT
    NULL, v.member_key, l.member_key, if(electric_vehicle_type ILIKE '%battery%', 1, 2),
    list_position([
        'CLEAN ALTERNATIVE FUEL VEHICLE ELIGIBLE',
        'NOT ELIGIBLE DUE TO LOW BATTERY RANGE',
        'ELIGIBILITY UNKNOWN AS BATTERY RANGE HAS NOT BEEN RESEARCHED'
    ], cafv_eligibility),
    u.member_key, model_year * 10000 + 101, electric_range, base_msrp, legislative_district, dol_vehicle_id,
    (3 - list_count([v.member_key, l.member_key, u.member_key]))::INT, change_id
FROM records
LEFT JOIN stored_members v ON v.member = ['VEHICLE', make, model]
LEFT JOIN stored_members l ON l.member = ['LOCATION', city, county, state, postal_code::VARCHAR]
LEFT JOIN stored_members u ON u.member = ['UTILITY', coalesce(nullif(electric_utility, ''), 'UNKNOWN')]
WHERE model_year BETWEEN 2000 AND 2023 AND state IS NOT NULL AND postal_code IS NOT NULL
    AND make <> '' AND model <> '' AND county <> '' AND city <> ''
    AND regexp_matches(electric_vehicle_type, 'battery|plug-in', 'i')

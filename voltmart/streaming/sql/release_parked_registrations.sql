-- uses: stream_fact_lookup, described_rows
-- The parked changes, with null in place of every key that is newly given out.
WITH gained AS (
    SELECT DISTINCT [upper(part) FOR part IN parts] AS member
    FROM (
        SELECT unnest([[make, model], [city, county, state, postal_code::VARCHAR], [utility_name]]) AS parts
        FROM described_rows
    )
), names AS (
    SELECT DISTINCT
        change_id, postal_code,
        upper(trim(COLUMNS(['make', 'model', 'city', 'county', 'state', 'electric_utility']), ' '))
    FROM registration_changes
)
SELECT
    parked.* EXCLUDE (parked),
    concat_ws(',',
        if(vehicle_key IS NULL, 'vehicle', NULL), if(location_key IS NULL, 'location', NULL),
        if(utility_key IS NULL, 'utility', NULL)
    ) AS waited_for,
    concat_ws(',',
        if(vehicle_key IS NULL AND v.member IS NULL, 'vehicle', NULL),
        if(location_key IS NULL AND l.member IS NULL, 'location', NULL),
        if(utility_key IS NULL AND u.member IS NULL, 'utility', NULL)
    ) AS still_missing,
    still_missing = '' AS released
FROM (SELECT * FROM stream_fact_lookup WHERE parked) parked
JOIN names USING (change_id)
LEFT JOIN gained v ON v.member = [make, model]
LEFT JOIN gained l ON l.member = [city, county, state, postal_code::VARCHAR]
LEFT JOIN gained u ON u.member = [coalesce(nullif(electric_utility, ''), 'UNKNOWN')]

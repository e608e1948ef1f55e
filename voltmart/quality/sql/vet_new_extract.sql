-- uses: fact_rows, preprocessed_cells
WITH extract_rows AS (
    SELECT
        upper(trim(COLUMNS(['make', 'model', 'city', 'county', 'state', 'electric_utility', 'cafv_eligibility']), ' ')),
        try_cast(COLUMNS(['postal_code', 'model_year']) AS INT),
        if(electric_vehicle_type ILIKE '%battery%', 1, 2) AS ev_type_key
    FROM preprocessed_cells
    WHERE NOT list_contains([cell.misfit FOR cell IN cells], true) AND preprocessed_cells.state <> ''
        AND regexp_matches(electric_vehicle_type, 'battery|plug-in', 'i')
), sides AS (
    SELECT false AS is_new, make, model, city, county, state, postal_code, utility_name,
        model_year, ev_type_key, cafv_key
    FROM fact_rows
    UNION ALL
    SELECT true, make, model, city, county, state, postal_code, coalesce(nullif(electric_utility, ''), 'UNKNOWN'),
        model_year, ev_type_key, list_position([
            'CLEAN ALTERNATIVE FUEL VEHICLE ELIGIBLE',
            'NOT ELIGIBLE DUE TO LOW BATTERY RANGE',
            'ELIGIBILITY UNKNOWN AS BATTERY RANGE HAS NOT BEEN RESEARCHED'
        ], cafv_eligibility)
    FROM extract_rows
    WHERE model_year BETWEEN 2000 AND 2023 AND postal_code IS NOT NULL AND '' NOT IN (make, model, city, county)
), memberships AS (
    SELECT is_new, unnest(['vehicle', 'location', 'utility', 'date', 'ev_type', 'cafv']) AS dimension_name, unnest([
        [make, model], [city, county, state, postal_code::VARCHAR], [utility_name],
        [model_year::VARCHAR], [ev_type_key::VARCHAR], [cafv_key::VARCHAR]
    ]) AS member
    FROM sides
), members AS (
    SELECT dimension_name, count(*) FILTER (NOT is_new) AS was, count(*) FILTER (is_new) AS now,
        abs(was / nullif(sum(was) OVER d, 0) - now / nullif(sum(now) OVER d, 0)) AS gap
    FROM memberships GROUP BY dimension_name, member WINDOW d AS (PARTITION BY dimension_name)
)
SELECT
    dimension_name, coalesce(sum(was), 0)::BIGINT AS current_rows, coalesce(sum(now), 0)::BIGINT AS new_rows,
    count(*) FILTER (was = 0) AS added_members, count(*) FILTER (now = 0) AS lost_members,
    sum(gap) / 2 AS share_distance
FROM (SELECT unnest(['vehicle', 'location', 'utility', 'date', 'ev_type', 'cafv']) AS dimension_name)
LEFT JOIN members USING (dimension_name)
GROUP BY dimension_name

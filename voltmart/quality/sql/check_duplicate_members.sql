WITH members(table_name, member_key, parts) AS (
    SELECT 'dim_vehicle', vehicle_key, [make, model] FROM stored_vehicles
    UNION ALL SELECT 'dim_location', location_key, [city, county, state, postal_code::VARCHAR] FROM stored_locations
    UNION ALL SELECT 'dim_utility', utility_key, [utility_name] FROM stored_utilities
), surplus AS (
    SELECT DISTINCT
        table_name, member_key AS surplus_key,
        min(member_key) OVER (PARTITION BY table_name, [upper(trim(part, ' ')) FOR part IN parts]) AS surviving_key
    FROM members
    QUALIFY surplus_key > surviving_key
), used AS (
    SELECT
        unnest(['dim_vehicle', 'dim_location', 'dim_utility']) AS used_table,
        unnest([vehicle_key, location_key, utility_key]) AS used_key
    FROM stored_facts
)
SELECT surplus.*, count(used_key) AS fact_rows
FROM surplus LEFT JOIN used ON used_table = table_name AND used_key = surplus_key
GROUP BY ALL

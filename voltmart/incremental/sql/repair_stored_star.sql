WITH members(dimension, member_key, parts) AS (
    SELECT 'vehicle', vehicle_key, [make, model] FROM (FROM stored_vehicles UNION ALL FROM later_vehicles)
    UNION ALL
    SELECT 'location', location_key, [city, county, state, postal_code::VARCHAR]
    FROM (FROM stored_locations UNION ALL FROM later_locations)
    UNION ALL
    SELECT 'utility', utility_key, [utility_name] FROM (FROM stored_utilities UNION ALL FROM later_utilities)
), sound AS (
    SELECT dimension, member_key, any_value(member) AS member
    FROM (SELECT DISTINCT dimension, member_key, [upper(trim(part, ' ')) FOR part IN parts] AS member FROM members)
    WHERE member_key IS NOT NULL
    GROUP BY ALL
    HAVING count(*) = 1
), replaced AS (
    SELECT dimension, member_key, min(member_key) OVER (PARTITION BY dimension, member) AS survivor
    FROM sound
    QUALIFY survivor < member_key
)
SELECT
    f.* REPLACE (
        coalesce(v.survivor, vehicle_key) AS vehicle_key, coalesce(l.survivor, location_key) AS location_key,
        coalesce(u.survivor, utility_key) AS utility_key
    ),
    list_count([v.survivor, l.survivor, u.survivor])::INT AS repointed_keys
FROM (FROM stored_facts UNION ALL FROM later_facts) f
LEFT JOIN replaced v ON v.dimension = 'vehicle' AND v.member_key = vehicle_key
LEFT JOIN replaced l ON l.dimension = 'location' AND l.member_key = location_key
LEFT JOIN replaced u ON u.dimension = 'utility' AND u.member_key = utility_key

-- The smallest key of every member of the three stored dimensions.
WITH members(member, member_key) AS (
    SELECT ['vehicle', make, model], vehicle_key FROM stored_vehicles
    UNION ALL SELECT ['location', city, county, state, postal_code::VARCHAR], location_key FROM stored_locations
    UNION ALL SELECT ['utility', utility_name], utility_key FROM stored_utilities
)
SELECT [upper(trim(part, ' ')) FOR part IN m.member] AS member, min(member_key) AS member_key
FROM members m
WHERE member_key IS NOT NULL
GROUP BY 1

WITH members(key_column, key_value) AS (
    SELECT 'vehicle_key', vehicle_key FROM stored_vehicles
    UNION ALL SELECT 'location_key', location_key FROM stored_locations
    UNION ALL SELECT 'utility_key', utility_key FROM stored_utilities
    UNION ALL SELECT 'ev_type_key', unnest([1, 2])
    UNION ALL SELECT 'cafv_key', unnest([1, 2, 3])
    UNION ALL SELECT 'date_key', unnest(range(2000, 2024)) * 10000 + 101
), used AS (
    UNPIVOT stored_facts ON vehicle_key, location_key, utility_key, ev_type_key, cafv_key, date_key
    INTO NAME key_column VALUE key_value
)
SELECT ev_fact_key, key_column, key_value FROM used ANTI JOIN members USING (key_column, key_value)

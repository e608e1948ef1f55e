WITH keyed(table_name, key_value, content) AS (
    SELECT 'stored_facts', ev_fact_key, to_json(t) FROM stored_facts t
    UNION ALL SELECT 'stored_vehicles', vehicle_key, to_json(t) FROM stored_vehicles t
    UNION ALL SELECT 'stored_locations', location_key, to_json(t) FROM stored_locations t
    UNION ALL SELECT 'stored_utilities', utility_key, to_json(t) FROM stored_utilities t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL

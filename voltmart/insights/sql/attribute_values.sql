-- uses: fact_rows
-- Six rows per fact row, one for each of its attributes.
SELECT
    ev_type_code, electric_range,
    unnest(['make', 'state', 'county', 'postal_code', 'utility', 'model_year']) AS attribute,
    unnest([[make], [state], [state, county], [postal_code::VARCHAR], [utility_name], [model_year::VARCHAR]])
        AS value
FROM fact_rows

-- uses: fact_rows, build_dim_vehicle, build_dim_location, build_dim_utility
-- Fact rows with the keys and spellings of their members.
SELECT f.* EXCLUDE (make, model, city, county, state, postal_code, utility_name), v.*, l.*, u.*
FROM fact_rows f
JOIN build_dim_vehicle v ON (f.make, f.model) = (upper(v.make), upper(v.model))
JOIN build_dim_location l
    ON (f.city, f.county, f.state, f.postal_code) = (upper(l.city), upper(l.county), upper(l.state), l.postal_code)
JOIN build_dim_utility u ON f.utility_name = upper(u.utility_name)

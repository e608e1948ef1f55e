-- uses: fact_rows, stored_members
-- The appended facts without their row ids, which may come in any order.
SELECT
    coalesce(v.member_key, (SELECT coalesce(max(vehicle_key), 0) FROM stored_vehicles)
        + dense_rank() OVER (PARTITION BY v.member_key ORDER BY make, model)) AS vehicle_key,
    coalesce(l.member_key, (SELECT coalesce(max(location_key), 0) FROM stored_locations)
        + dense_rank() OVER (PARTITION BY l.member_key ORDER BY city, county, state, postal_code)) AS location_key,
    ev_type_key, cafv_key,
    coalesce(u.member_key, (SELECT coalesce(max(utility_key), 0) FROM stored_utilities)
        + dense_rank() OVER (PARTITION BY u.member_key ORDER BY utility_name)) AS utility_key,
    date_key, (3 - list_count([v.member_key, l.member_key, u.member_key]))::INT AS new_members,
    electric_range, base_msrp, legislative_district, dol_vehicle_id
FROM fact_rows
ANTI JOIN stored_facts USING (dol_vehicle_id)
LEFT JOIN stored_members v ON v.member = ['VEHICLE', make, model]
LEFT JOIN stored_members l ON l.member = ['LOCATION', city, county, state, postal_code::VARCHAR]
LEFT JOIN stored_members u ON u.member = ['UTILITY', utility_name]
WHERE dol_vehicle_id IS NOT NULL

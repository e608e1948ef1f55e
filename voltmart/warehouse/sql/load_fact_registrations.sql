-- uses: keyed_rows
-- The fact table without its row ids, which may come in any order.
SELECT
    vehicle_key, location_key, ev_type_key, cafv_key, utility_key, date_key,
    electric_range, base_msrp, legislative_district, dol_vehicle_id
FROM keyed_rows

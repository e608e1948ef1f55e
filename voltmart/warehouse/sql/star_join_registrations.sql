-- uses: keyed_rows
-- The wide rows without their row ids, which may come in any order.
SELECT
    make, model, city, county, state, ev_type_code,
    ['Fully Electric', 'Hybrid Electric'][ev_type_key] AS ev_type_category, cafv_short_label, is_eligible,
    utility_label, model_year, ev_era, electric_range, base_msrp, legislative_district
FROM keyed_rows
WHERE cafv_key IS NOT NULL

-- uses: cafv_eligibility_by_type
SELECT
    ev_type_code AS ev_type, cafv_short_label AS cafv_label, is_eligible, registrations,
    avg_electric_range AS avg_range, ev_type || ' — ' || cafv_label AS bar_label,
    format('{:,}', registrations) AS registrations_label,
    (row_number() OVER (ORDER BY ev_type_code, registrations DESC, cafv_short_label))::INT AS chart_position
FROM cafv_eligibility_by_type

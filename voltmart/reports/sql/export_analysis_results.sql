-- uses: registrations_by_make, bev_phev_by_year, top_counties, cafv_eligibility_by_type, top_utilities, adoption_by_era
WITH records(result_name, line_no, cells) AS (
    SELECT 'registrations_by_make', row_number() OVER (ORDER BY registrations DESC, upper(make)),
        [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM registrations_by_make
    UNION ALL
    SELECT 'bev_phev_by_year', row_number() OVER (ORDER BY model_year, ev_type_code),
        [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM bev_phev_by_year
    UNION ALL
    SELECT 'top_counties', row_number() OVER (ORDER BY registrations DESC, upper(county), upper(state)),
        [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM top_counties
    UNION ALL
    SELECT 'cafv_eligibility_by_type',
        row_number() OVER (ORDER BY ev_type_code, registrations DESC, cafv_short_label),
        [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM cafv_eligibility_by_type
    UNION ALL
    SELECT 'top_utilities', row_number() OVER (ORDER BY registrations DESC, upper(utility_label)),
        [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM top_utilities
    UNION ALL
    SELECT 'adoption_by_era', row_number() OVER (ORDER BY right(ev_era, 10), decade),
        [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM adoption_by_era
)
SELECT result_name, line_no::INT AS line_no, array_to_string([
    if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
    FOR cell IN cells
], ',') AS line_text
FROM records

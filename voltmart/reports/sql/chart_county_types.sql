-- uses: top_counties
SELECT
    county, state, unnest(['BEV', 'PHEV']) AS ev_type, unnest([bev_count, phev_count]) AS registrations,
    (row_number() OVER (ORDER BY c.registrations DESC, upper(county), upper(state)))::INT AS chart_position
FROM top_counties c

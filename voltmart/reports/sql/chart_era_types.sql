-- uses: chart_era_summary
SELECT
    ev_era, unnest(['BEV', 'PHEV']) AS ev_type, unnest([bev_count, phev_count]) AS registrations, chart_position
FROM chart_era_summary

-- uses: chart_top_makes, chart_year_series, chart_county_types, chart_eligibility, chart_utility_types, chart_era_types
WITH sizes(chart_table, row_count, total) AS (
    SELECT 'chart_top_makes', count(*), sum(registrations) FROM chart_top_makes
    UNION ALL SELECT 'chart_year_series', count(*), sum(registrations) FROM chart_year_series
    UNION ALL SELECT 'chart_county_types', count(*), sum(registrations) FROM chart_county_types
    UNION ALL SELECT 'chart_eligibility', count(*), sum(registrations) FROM chart_eligibility
    UNION ALL SELECT 'chart_utility_types', count(*), sum(registrations) FROM chart_utility_types
    UNION ALL SELECT 'chart_era_summary', count(*), sum(registrations) FROM chart_era_summary
    UNION ALL SELECT 'chart_era_types', count(*), sum(registrations) FROM chart_era_types
)
SELECT chart_table, row_count, coalesce(total, 0)::BIGINT AS registrations FROM sizes

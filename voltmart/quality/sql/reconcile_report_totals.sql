-- uses: registrations_by_make, bev_phev_by_year, top_counties, cafv_eligibility_by_type, top_utilities, adoption_by_era
WITH shown(result_name, result_rows, total) AS (
    SELECT 'registrations_by_make', count(*), sum(registrations) FROM registrations_by_make
    UNION ALL SELECT 'bev_phev_by_year', count(*), sum(registrations) FROM bev_phev_by_year
    UNION ALL SELECT 'top_counties', count(*), sum(registrations) FROM top_counties
    UNION ALL SELECT 'cafv_eligibility_by_type', count(*), sum(registrations) FROM cafv_eligibility_by_type
    UNION ALL SELECT 'top_utilities', count(*), sum(registrations) FROM top_utilities
    UNION ALL SELECT 'adoption_by_era', count(*), sum(registrations) FROM adoption_by_era
), omitted(result_name, n) AS (
    SELECT 'top_counties', count(*) FROM fact_rows f
    ANTI JOIN top_counties t ON f.county = upper(t.county) AND f.state = upper(t.state)
    UNION ALL
    SELECT 'top_utilities', count(*) FROM fact_rows ANTI JOIN top_utilities ON utility_name = upper(utility_label)
    UNION ALL
    SELECT 'cafv_eligibility_by_type', count(*) FROM fact_rows WHERE cafv_key IS NULL
), totals AS (
    SELECT
        result_name, result_rows, coalesce(total, 0)::BIGINT AS reported, coalesce(n, 0) AS left_out,
        (SELECT count(*) FROM fact_rows) AS fact_rows
    FROM shown LEFT JOIN omitted USING (result_name)
)
SELECT *, reported + left_out = fact_rows AS balanced FROM totals

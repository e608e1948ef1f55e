-- uses: fact_rows
SELECT
    state, nullif(upper(f.legislative_district), '') AS legislative_district, count(*) AS registrations,
    count(*) FILTER (cafv_key = 1) AS eligible_count, count(*) FILTER (cafv_key = 2) AS not_eligible_count,
    count(*) FILTER (cafv_key = 3) AS unknown_count, count(*) FILTER (cafv_key IS NULL) AS unlisted_count,
    eligible_count / nullif(eligible_count + not_eligible_count, 0) AS eligible_share
FROM fact_rows f
GROUP BY 1, 2

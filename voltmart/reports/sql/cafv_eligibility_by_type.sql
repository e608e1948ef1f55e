-- uses: fact_rows
SELECT
    ev_type_code, cafv_short_label, is_eligible, count(*) AS registrations,
    trunc(avg(electric_range))::BIGINT AS avg_electric_range
FROM fact_rows
WHERE cafv_key IS NOT NULL
GROUP BY ALL

-- uses: fact_rows
SELECT
    model_year, ev_era, ev_type_code, count(*) AS registrations,
    trunc(avg(electric_range))::BIGINT AS avg_electric_range
FROM fact_rows
GROUP BY ALL

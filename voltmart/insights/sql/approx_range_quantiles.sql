-- uses: fact_rows
SELECT
    utility_name, ev_type_code, count(*) AS known_rows, quantile_disc(electric_range, 0.1) AS p10_range,
    quantile_disc(electric_range, 0.5) AS p50_range, quantile_disc(electric_range, 0.9) AS p90_range
FROM fact_rows
WHERE electric_range > 0
GROUP BY ALL

-- uses: fact_rows
SELECT
    model_year, ev_type_code, count(miles) AS known_rows, count(*) - count(miles) AS unknown_rows,
    avg(miles) AS mean_range, quantile_cont(miles, 0.25) AS p25_range,
    quantile_cont(miles, 0.5) AS median_range, quantile_cont(miles, 0.75) AS p75_range
FROM (SELECT *, CASE WHEN electric_range > 0 THEN electric_range::DOUBLE END AS miles FROM fact_rows)
GROUP BY ALL

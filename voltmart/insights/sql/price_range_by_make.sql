-- uses: fact_rows
SELECT
    make, ev_type_code, count(*) AS priced_rows, avg(base_msrp::DOUBLE) AS mean_msrp,
    median(base_msrp::DOUBLE) AS median_msrp, sum(base_msrp) / sum(electric_range) AS msrp_per_mile,
    CASE WHEN count(DISTINCT base_msrp) > 1 AND count(DISTINCT electric_range) > 1
        THEN corr(base_msrp, electric_range)
    END AS price_range_corr
FROM fact_rows
WHERE base_msrp > 0 AND electric_range > 0
GROUP BY ALL

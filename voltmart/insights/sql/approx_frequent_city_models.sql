-- uses: fact_rows
SELECT
    state, city, make, model, count(*) AS approx_registrations, (sum(count(*)) OVER ())::BIGINT AS fact_rows
FROM fact_rows
GROUP BY state, city, make, model
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()

-- uses: fact_rows
SELECT
    state, county,
    (row_number() OVER (PARTITION BY state, county ORDER BY count(*) DESC, make, model))::INT AS model_rank,
    make, model, count(*) AS registrations,
    count(*) / sum(count(*)) OVER (PARTITION BY state, county) AS county_share,
    county_share / (sum(count(*)) OVER (PARTITION BY make, model) / sum(count(*)) OVER ()) AS location_quotient
FROM fact_rows
GROUP BY state, county, make, model
QUALIFY model_rank <= 3

-- uses: fact_rows
WITH years AS (
    SELECT state, county, unnest(range(2016, 2024)) AS model_year
    FROM (SELECT DISTINCT state, county FROM fact_rows WHERE model_year >= 2016)
), series AS (
    SELECT state, county, model_year, count(make) AS n
    FROM years LEFT JOIN fact_rows USING (state, county, model_year)
    GROUP BY ALL
)
SELECT
    state, county, sum(n)::BIGINT AS recent_registrations,
    exp(regr_slope(ln(n + 1), model_year - 2024)) AS yearly_factor,
    greatest(round(exp(regr_intercept(ln(n + 1), model_year - 2024)) - 1), 0)::BIGINT AS forecast_2024
FROM series
GROUP BY ALL

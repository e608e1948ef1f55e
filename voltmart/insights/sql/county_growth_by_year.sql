-- uses: fact_rows
WITH years AS (
    SELECT
        state, county,
        unnest(generate_series(min(model_year), (SELECT max(model_year) FROM fact_rows)))::INT AS model_year
    FROM fact_rows
    GROUP BY state, county
), series AS (
    SELECT state, county, model_year, count(make) AS registrations
    FROM years LEFT JOIN fact_rows USING (state, county, model_year)
    GROUP BY ALL
)
SELECT
    *, (sum(registrations) OVER w)::BIGINT AS cumulative_registrations,
    registrations / nullif(lag(registrations) OVER w, 0) AS growth_factor
FROM series
WINDOW w AS (PARTITION BY state, county ORDER BY model_year)

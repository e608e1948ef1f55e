-- uses: attribute_values
WITH deviations AS (
    SELECT
        *,
        avg(electric_range) OVER (PARTITION BY ev_type_code, attribute) AS type_mean,
        avg(electric_range) OVER (PARTITION BY ev_type_code, attribute, value) AS value_mean
    FROM attribute_values
    WHERE electric_range > 0
)
SELECT
    ev_type_code, attribute, count(*) AS known_rows, count(DISTINCT value) AS distinct_values,
    sum((value_mean - type_mean) ** 2) / nullif(sum((electric_range - type_mean) ** 2), 0) AS eta_squared
FROM deviations
GROUP BY ALL

-- uses: attribute_values
WITH counts AS (
    SELECT
        attribute, value, count(*) AS value_rows, unnest(['BEV', 'PHEV']) AS ev_type,
        unnest([count(*) FILTER (ev_type_code = 'BEV'), count(*) FILTER (ev_type_code = 'PHEV')]) AS observed
    FROM attribute_values
    GROUP BY attribute, value
), cells AS (
    SELECT
        *,
        value_rows * sum(observed) OVER (PARTITION BY attribute, ev_type)
            / sum(observed) OVER (PARTITION BY attribute) AS expected
    FROM counts
)
SELECT
    attribute, count(DISTINCT value) AS distinct_values, sum((observed - expected) ** 2 / expected) AS chi_square,
    sqrt(chi_square / sum(observed)) AS cramers_v
FROM cells
WHERE expected > 0
GROUP BY attribute

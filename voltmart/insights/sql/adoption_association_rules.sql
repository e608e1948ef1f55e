-- uses: fact_rows
WITH rules AS (
    SELECT
        make, state, utility_name, model_year, ev_type_code,
        (sum(count(*)) OVER (PARTITION BY make, state, utility_name, model_year))::BIGINT AS condition_rows,
        count(*) AS rule_rows
    FROM fact_rows
    GROUP BY ev_type_code, CUBE (make, state, utility_name, model_year)
    HAVING grouping(make, state, utility_name, model_year) < 15
), types AS (
    SELECT ev_type_code, count(*) AS type_rows, sum(count(*)) OVER () AS all_rows
    FROM fact_rows
    GROUP BY ev_type_code
)
SELECT rules.*, rule_rows / condition_rows AS confidence, confidence / (type_rows / all_rows) AS lift
FROM rules JOIN types USING (ev_type_code)
WHERE rule_rows * 500 >= all_rows AND rule_rows * 5 >= condition_rows * 3

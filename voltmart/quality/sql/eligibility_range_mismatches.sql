-- uses: fact_rows
SELECT
    make, model, cafv_key AS stated_key,
    CASE WHEN coalesce(electric_range, 0) = 0 THEN 3 WHEN electric_range < 30 THEN 2 ELSE 1 END AS expected_key,
    count(*) AS registrations
FROM fact_rows
WHERE stated_key <> expected_key
GROUP BY ALL

-- uses: fact_rows
WITH fleets AS (
    SELECT
        utility_name, count(*) AS registrations,
        count(*) FILTER (era_no = 1) AS early_count, count(*) FILTER (era_no = 2) AS growth_count,
        count(*) FILTER (era_no = 3) AS mainstream_count, count(*) FILTER (era_no = 4) AS mass_count,
        count(DISTINCT (state, county)) AS counties
    FROM fact_rows
    GROUP BY utility_name
), makes AS (
    SELECT utility_name, make, count(*) AS n FROM fact_rows GROUP BY ALL
)
SELECT fleets.*, first(make ORDER BY n DESC, make) AS top_make, sum(n * n) / (sum(n) * sum(n)) AS make_concentration
FROM fleets JOIN makes USING (utility_name)
GROUP BY ALL

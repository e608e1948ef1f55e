-- uses: fact_rows
WITH shares AS (
    SELECT
        model_year, make, count(*) AS registrations,
        count(*) / sum(count(*)) OVER (PARTITION BY model_year) AS year_share,
        (rank() OVER (PARTITION BY model_year ORDER BY count(*) DESC))::INT AS share_rank
    FROM fact_rows
    GROUP BY model_year, make
)
SELECT
    s.*,
    CASE WHEN s.model_year - 1 IN (SELECT model_year FROM shares) THEN coalesce(p.year_share, 0) END
        AS previous_share
FROM shares s LEFT JOIN shares p ON p.make = s.make AND p.model_year = s.model_year - 1

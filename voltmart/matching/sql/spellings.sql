-- uses: fact_rows
-- The spellings of cities per county and of models per make.
SELECT ['city', state, county] AS scope, city AS name, count(*) AS registrations FROM fact_rows GROUP BY ALL
UNION ALL
SELECT ['model', make], model, count(*) FROM fact_rows GROUP BY ALL

-- uses: clean_registrations
WITH codes AS (
    SELECT upper(c.state) AS state, upper(c.county) AS county, upper(c.city) AS city, postal_code, count(*) AS n
    FROM clean_registrations c
    GROUP BY ALL
), commonest AS (
    SELECT *, n / sum(n) OVER (PARTITION BY state, county, city) AS code_share
    FROM codes
    WHERE postal_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, county, city ORDER BY n DESC, postal_code) = 1
)
SELECT state, county, city, lost.n AS lost_rows, commonest.postal_code AS likely_postal_code, code_share
FROM codes lost LEFT JOIN commonest USING (state, county, city)
WHERE lost.postal_code IS NULL

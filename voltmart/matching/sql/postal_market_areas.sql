-- uses: fact_rows
WITH RECURSIVE codes AS (
    SELECT DISTINCT state, city, postal_code FROM fact_rows
), links AS (
    SELECT DISTINCT state, a.city AS a, b.city AS b FROM codes a JOIN codes b USING (state, postal_code)
), reach AS (
    SELECT state, a, b FROM links
    UNION
    SELECT reach.state, reach.a, links.b FROM reach JOIN links ON reach.state = links.state AND reach.b = links.a
), cities AS (
    SELECT state, a AS city, min(b) AS area_name, count(*) AS area_cities FROM reach GROUP BY ALL
), areas AS (
    SELECT state, area_name, count(DISTINCT postal_code) AS area_postal_codes, count(*) AS area_registrations
    FROM fact_rows JOIN cities USING (state, city)
    GROUP BY ALL
)
SELECT * FROM cities JOIN areas USING (state, area_name)

-- uses: top_counties
SELECT
    (row_number() OVER (ORDER BY registrations DESC, upper(county), upper(state)))::INT AS county_rank,
    * REPLACE (upper(county) AS county, upper(state) AS state)
FROM top_counties

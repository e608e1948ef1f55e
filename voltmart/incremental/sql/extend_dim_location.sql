-- uses: clean_registrations
WITH places AS (
    SELECT location_key, city, county, state, postal_code FROM stored_locations WHERE location_key IS NOT NULL
    UNION ALL
    SELECT NULL, city, county, state, postal_code FROM clean_registrations
), members AS (
    SELECT
        min(location_key) AS stored_key, upper(trim(p.city, ' ')) AS city, upper(trim(p.county, ' ')) AS county,
        upper(trim(p.state, ' ')) AS state, postal_code
    FROM places p
    GROUP BY ALL
)
SELECT
    coalesce(
        stored_key,
        (SELECT coalesce(max(location_key), 0) FROM stored_locations)
            + row_number() OVER (PARTITION BY stored_key ORDER BY city, county, state, postal_code NULLS FIRST)
    ) AS location_key,
    *
FROM members

WITH tracts AS (
    SELECT
        lpad(trim(census_tract_2020, ' '), 11, '0') AS tract, left(tract, 5) AS county_code,
        count(*) AS registrations, count(*) FILTER (electric_vehicle_type ILIKE '%battery%') AS bev_count
    FROM raw_registrations
    WHERE regexp_full_match(trim(census_tract_2020, ' '), '[0-9]{10,11}')
    GROUP BY tract
)
SELECT
    *, registrations / sum(registrations) OVER (PARTITION BY county_code) AS county_share,
    (rank() OVER (PARTITION BY county_code ORDER BY registrations DESC))::INT AS county_rank
FROM tracts

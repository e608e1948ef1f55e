-- uses: fact_rows
-- The exact counts that the sketches estimate.
SELECT
    CASE grouping(state, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END AS area_level,
    state, county, count(*) AS registrations,
    count(DISTINCT dol_vehicle_id) AS vehicles, count(DISTINCT vin) AS vins
FROM fact_rows
GROUP BY ROLLUP (state, county)
HAVING count(*) > 0

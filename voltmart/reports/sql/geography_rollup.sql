-- uses: fact_rows
WITH areas AS (
    SELECT
        [step FOR step IN [state, county, city] IF step IS NOT NULL] AS path, state, county, city,
        count(*) AS registrations, count(*) FILTER (ev_type_code = 'BEV') AS bev_count,
        count(*) FILTER (ev_type_code = 'PHEV') AS phev_count,
        trunc(avg(electric_range))::BIGINT AS avg_electric_range
    FROM fact_rows
    GROUP BY ROLLUP (state, county, city)
    HAVING count(*) > 0
)
SELECT
    ['all', 'state', 'county', 'city'][len(area.path) + 1] AS area_level, area.* EXCLUDE (path),
    area.registrations / parent.registrations AS share_of_parent
FROM areas area
LEFT JOIN areas parent ON parent.path = CASE WHEN len(area.path) > 0 THEN array_pop_back(area.path) END

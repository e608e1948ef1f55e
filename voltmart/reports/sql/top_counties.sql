-- uses: described_rows
SELECT
    min(r.county) AS county, min(r.state) AS state, count(*) AS registrations,
    trunc(avg(electric_range))::BIGINT AS avg_electric_range,
    count(*) FILTER (ev_type_code = 'BEV') AS bev_count, count(*) FILTER (ev_type_code = 'PHEV') AS phev_count
FROM described_rows r
WHERE postal_code IS NOT NULL
GROUP BY upper(r.county), upper(r.state)
ORDER BY registrations DESC, upper(r.county), upper(r.state)
LIMIT 15

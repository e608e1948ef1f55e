-- uses: keyed_rows
SELECT
    utility_label, count(*) AS registrations, trunc(avg(electric_range))::BIGINT AS avg_electric_range,
    count(*) FILTER (ev_type_code = 'BEV') AS bev_count, count(*) FILTER (ev_type_code = 'PHEV') AS phev_count
FROM keyed_rows
GROUP BY utility_label
ORDER BY registrations DESC, upper(utility_label)
LIMIT 10

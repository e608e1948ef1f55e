-- uses: fact_rows
SELECT
    ev_era, decade, count(*) AS registrations, trunc(avg(electric_range))::BIGINT AS avg_electric_range,
    count(*) FILTER (ev_type_code = 'BEV') AS bev_count, count(*) FILTER (ev_type_code = 'PHEV') AS phev_count
FROM fact_rows
GROUP BY ALL

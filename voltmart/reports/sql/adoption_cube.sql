-- uses: fact_rows
SELECT
    grouping(make, state, ev_era, cafv_key)::INT AS rolled_up, make, state, ev_era, cafv_key,
    count(*) AS registrations, count(*) FILTER (ev_type_code = 'BEV') AS bev_count,
    trunc(avg(electric_range))::BIGINT AS avg_electric_range
FROM fact_rows
GROUP BY CUBE (make, state, ev_era, cafv_key)
HAVING count(*) > 0

-- uses: fact_rows
WITH decades AS (
    SELECT
        ev_era, era_no, decade, count(*) AS n, count(*) FILTER (ev_type_code = 'BEV') AS bev,
        trunc(avg(electric_range)) AS miles
    FROM fact_rows
    GROUP BY ALL
), eras AS (
    SELECT
        ev_era, sum(n)::BIGINT AS registrations, round_even(avg(miles), 0)::BIGINT AS avg_range,
        sum(bev)::BIGINT AS bev_count, sum(n - bev)::BIGINT AS phev_count, era_no AS chart_position
    FROM decades
    GROUP BY ALL
)
SELECT *, avg_range * max(registrations) OVER () / nullif(max(avg_range) OVER (), 0) AS scaled_avg_range
FROM eras

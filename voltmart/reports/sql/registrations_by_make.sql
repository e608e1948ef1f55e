-- uses: keyed_rows
SELECT
    min(r.make) AS make, count(*) AS registrations, trunc(avg(electric_range))::BIGINT AS avg_electric_range,
    max(electric_range) AS max_electric_range
FROM keyed_rows r
GROUP BY upper(r.make)

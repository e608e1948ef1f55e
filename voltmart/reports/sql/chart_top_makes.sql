-- uses: registrations_by_make
WITH largest AS (
    SELECT
        make, registrations, avg_electric_range AS avg_range, max_electric_range AS max_range,
        (row_number() OVER (ORDER BY registrations DESC, upper(make)))::INT AS chart_position
    FROM registrations_by_make
    QUALIFY chart_position <= 10
)
SELECT *, avg_range * max(registrations) OVER () / nullif(max(avg_range) OVER (), 0) AS scaled_avg_range
FROM largest

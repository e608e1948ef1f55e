WITH points AS (
    SELECT
        regexp_extract(
            trim(vehicle_location, ' '), '^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['x', 'y']
        ) AS point,
        try_cast(point['x'] AS DOUBLE) AS x, try_cast(point['y'] AS DOUBLE) AS y, electric_vehicle_type
    FROM raw_registrations
), cells AS (
    SELECT
        floor(8 * x)::INT AS cell_x, floor(8 * y)::INT AS cell_y, count(*) AS registrations,
        count(*) FILTER (electric_vehicle_type ILIKE '%battery%') AS bev_count
    FROM points
    WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90
    GROUP BY ALL
)
SELECT c.*, sum(n.registrations)::BIGINT AS nearby_registrations
FROM cells c
JOIN cells n ON n.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1 AND n.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1
GROUP BY ALL

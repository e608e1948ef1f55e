-- uses: fact_rows
WITH known AS (
    SELECT *, if(electric_range > 0, electric_range, NULL) AS miles FROM fact_rows WHERE electric_range <> 0
), compared AS (
    SELECT *, CASE
        WHEN count(miles) OVER y >= 5 THEN {'miles': quantile_disc(miles, 0.5) OVER y, 'circle': 'model_year'}
        WHEN count(miles) OVER m >= 5 THEN {'miles': quantile_disc(miles, 0.5) OVER m, 'circle': 'model'}
        WHEN count(miles) OVER k >= 5 THEN {'miles': quantile_disc(miles, 0.5) OVER k, 'circle': 'make'}
        WHEN count(miles) OVER t >= 1 THEN {'miles': quantile_disc(miles, 0.5) OVER t, 'circle': 'type'}
    END AS peers
    FROM known
    WINDOW y AS (PARTITION BY ev_type_code, make, model, model_year), m AS (PARTITION BY ev_type_code, make, model),
        k AS (PARTITION BY ev_type_code, make), t AS (PARTITION BY ev_type_code)
)
SELECT
    dol_vehicle_id, make, model, ev_type_code, model_year, electric_range,
    peers.miles AS usual_range, peers.circle AS compared_with
FROM compared
WHERE electric_range < 0 OR greatest(electric_range / usual_range, usual_range / electric_range) >= 3

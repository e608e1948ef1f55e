-- uses: fact_rows
WITH known AS (
    SELECT make, model, ev_type_code, model_year, trunc(avg(electric_range))::INT AS filled_range
    FROM fact_rows
    WHERE electric_range > 0
    GROUP BY ALL
)
SELECT dol_vehicle_id, make, model, ev_type_code, f.model_year, known.model_year AS source_year, filled_range
FROM (SELECT * FROM fact_rows WHERE coalesce(electric_range, 0) <= 0) f
ASOF LEFT JOIN known USING (make, model, ev_type_code, model_year)

-- uses: fact_rows
WITH fresh AS (
    SELECT dol_vehicle_id, count(*) AS n, list_sort(list(DISTINCT to_json(
        (date_key, ev_type_key, electric_range, base_msrp, legislative_district)
    ))) AS versions
    FROM fact_rows
    GROUP BY dol_vehicle_id
), stored AS (
    SELECT dol_vehicle_id, count(*) AS n, list_sort(list(DISTINCT to_json(
        (date_key, ev_type_key, electric_range, base_msrp, trim(legislative_district, ' '))
    ))) AS versions
    FROM stored_facts
    GROUP BY dol_vehicle_id
)
SELECT
    dol_vehicle_id,
    CASE WHEN stored.n IS NULL THEN 'added' WHEN fresh.n IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    coalesce(stored.n, 0) AS stored_rows, coalesce(fresh.n, 0) AS fresh_rows
FROM fresh FULL JOIN stored USING (dol_vehicle_id)
WHERE dol_vehicle_id IS NOT NULL AND fresh.versions IS DISTINCT FROM stored.versions

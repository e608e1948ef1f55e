SELECT
    dol_vehicle_id, change_id AS last_change_id,
    make_timestamp(epoch_us(min(changed_at) OVER vehicle)) AS first_changed_at,
    make_timestamp(epoch_us(changed_at)) AS last_changed_at, change_kind <> 'cancel' AS is_active,
    make, model, county, state, postal_code, count(*) OVER vehicle AS changes
FROM (SELECT DISTINCT * FROM registration_changes WHERE dol_vehicle_id IS NOT NULL)
WINDOW vehicle AS (PARTITION BY dol_vehicle_id)
QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at DESC, change_id DESC) = 1

WITH latest AS (
    SELECT * FROM registration_changes
    WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM staged_registrations ANTI JOIN latest USING (dol_vehicle_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_kind, changed_at, published_at) FROM latest WHERE change_kind <> 'cancel'

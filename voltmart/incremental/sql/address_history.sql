WITH events AS (
    SELECT dol_vehicle_id, changed_at, CASE WHEN change_kind <> 'cancel' THEN {
        'city': upper(trim(city, ' ')), 'county': upper(trim(county, ' ')),
        'state': upper(trim(state, ' ')), 'postal_code': postal_code
    } END AS address
    FROM registration_changes
    WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM events
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at)
)
SELECT
    dol_vehicle_id, (count(address) OVER w)::INT AS period_no, address.*,
    make_timestamp(epoch_us(changed_at)) AS valid_from,
    make_timestamp(epoch_us(lead(changed_at) OVER w)) AS valid_to
FROM turns
WINDOW w AS (PARTITION BY dol_vehicle_id ORDER BY changed_at)
QUALIFY address IS NOT NULL

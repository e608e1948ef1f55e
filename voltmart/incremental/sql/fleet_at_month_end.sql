WITH changes AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(changed_at))) AS change_month FROM registration_changes
), months AS (
    SELECT unnest(generate_series(min(change_month), max(change_month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM changes
), latest AS (
    SELECT * FROM months JOIN changes ON change_month <= month_start
    WHERE dol_vehicle_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY month_start, dol_vehicle_id ORDER BY changed_at DESC, change_id DESC)
), in_force AS (
    SELECT month_start, state, electric_vehicle_type FROM latest WHERE change_kind <> 'cancel'
    UNION ALL
    SELECT month_start, state, electric_vehicle_type
    FROM (SELECT *, unnest((SELECT list(month_start) FROM months)) AS month_start FROM staged_registrations)
    ANTI JOIN latest USING (month_start, dol_vehicle_id)
)
SELECT
    month_start, upper(trim(r.state, ' ')) AS state, count(*) AS registrations,
    count(*) FILTER (electric_vehicle_type ILIKE '%battery%') AS bev_count
FROM in_force r
GROUP BY 1, 2

SELECT
    make_timestamp(epoch_us(changed_at))::DATE AS change_date, count(*) AS changes,
    count(*) FILTER (change_kind = 'new') AS new_count, count(*) FILTER (change_kind = 'update') AS update_count,
    count(*) FILTER (change_kind = 'cancel') AS cancel_count,
    count(*) FILTER (epoch_us(published_at) - epoch_us(changed_at) > 168 * 3600000000) AS late_count
FROM (SELECT DISTINCT * FROM registration_changes)
GROUP BY ALL

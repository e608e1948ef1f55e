-- uses: top_utilities
WITH ranked AS (
    SELECT
        *,
        (row_number() OVER (ORDER BY registrations DESC, upper(utility_label)))::INT AS chart_position,
        (
            SELECT min(short_name) FROM utility_short_names
            WHERE upper(trim(utility_name, ' ')) = upper(utility_label)
        ) AS listed_name
    FROM top_utilities
)
SELECT
    coalesce(listed_name, utility_label) AS utility_short, unnest(['BEV', 'PHEV']) AS ev_type,
    unnest([bev_count, phev_count]) AS registrations, chart_position
FROM ranked

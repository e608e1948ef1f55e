WITH cells AS (
    SELECT name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_registrations)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
), declared AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE staged_registrations)
)
SELECT
    column_name, count(name) AS row_count, count(name) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values,
    CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_rows,
    CASE WHEN is_text THEN max(length(value))::INT END AS max_length,
    CASE WHEN NOT is_text THEN count(*) FILTER (value = '0') END AS zero_rows,
    CASE WHEN NOT is_text THEN min(try_cast(value AS BIGINT)) END AS min_value,
    CASE WHEN NOT is_text THEN max(try_cast(value AS BIGINT)) END AS max_value
FROM declared LEFT JOIN cells ON name = column_name
GROUP BY column_name, is_text

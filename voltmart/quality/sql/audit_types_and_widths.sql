-- uses: preprocessed_cells
SELECT
    column_name, count(value) AS present_rows,
    count(*) FILTER (misfit OR name = 'electric_utility' AND length(value) > 200) AS violations
FROM (DESCRIBE staged_registrations)
LEFT JOIN (SELECT unnest(cells, recursive := true) FROM preprocessed_cells) ON name = column_name
GROUP BY column_name

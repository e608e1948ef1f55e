-- uses: loaded_lines
SELECT
    file_name, count(line_no) AS data_lines, count(line_no) - count(reason) AS staged_rows,
    count(reason) AS quarantined_lines,
    (
        SELECT count(*) FROM loaded_lines l
        WHERE l.file_name = files.file_name AND model_year BETWEEN 2000 AND 2023 AND state IS NOT NULL
            AND trim(make, ' ') <> '' AND trim(model, ' ') <> ''
            AND trim(county, ' ') <> '' AND trim(city, ' ') <> ''
            AND regexp_matches(electric_vehicle_type, 'battery|plug-in', 'i')
    ) AS clean_rows
FROM (SELECT DISTINCT file_name FROM load_file_lines) files
LEFT JOIN judged_load_lines USING (file_name)
GROUP BY file_name

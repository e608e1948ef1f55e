-- uses: csv_lines
SELECT
    files.file_name,
    coalesce(len(fields), 0) AS header_columns,
    [n FOR n IN range(1, header_columns + 1) IF fields[n] NOT IN ('Vehicle Location', '2020 Census Tract')]
        AS kept
FROM (SELECT DISTINCT file_name FROM raw_file_lines) files
LEFT JOIN (SELECT * FROM csv_lines WHERE folder = 'raw' AND line_no = 1) USING (file_name)

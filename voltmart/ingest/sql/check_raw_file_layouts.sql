-- uses: raw_file_headers
SELECT
    file_name,
    header_columns::INT AS header_columns,
    (header_columns - len(kept))::INT AS dropped_columns,
    len(kept) = 15 AS accepted,
    count(line_no) AS data_lines,
    count(line_no) FILTER (fields IS NULL) AS broken_lines,
    count(line_no) FILTER (len(fields) < header_columns) AS short_lines,
    count(line_no) FILTER (len(fields) > header_columns) AS long_lines
FROM raw_file_headers
LEFT JOIN (SELECT * FROM csv_lines WHERE folder = 'raw' AND line_no <> 1) USING (file_name)
GROUP BY file_name, header_columns, kept

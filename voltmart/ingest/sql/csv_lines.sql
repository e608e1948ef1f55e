-- The non-empty lines of both landing folders with their fields, which are null if quoting is broken.
WITH lines AS (
    SELECT 'raw' AS folder, * FROM raw_file_lines
    UNION ALL
    SELECT 'load', * FROM load_file_lines
), bodies AS (
    SELECT *, regexp_replace(
        CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END, '\r$', ''
    ) AS body
    FROM lines
)
SELECT
    folder, file_name, line_no, line_text,
    CASE WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
        FOR field IN regexp_extract_all(body || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
FROM bodies
WHERE body <> ''

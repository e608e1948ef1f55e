-- uses: csv_lines
WITH data AS (
    SELECT * FROM csv_lines WHERE folder = 'load' AND line_no <> 1
), declared(position, name, width, bits) AS (
    VALUES
        (1, 'vin', 10, NULL), (2, 'county', 100, NULL), (3, 'city', 100, NULL), (4, 'state', 5, NULL),
        (5, 'postal_code', NULL, 32), (6, 'model_year', NULL, 32), (7, 'make', 100, NULL),
        (8, 'model', 100, NULL), (9, 'electric_vehicle_type', 100, NULL), (10, 'cafv_eligibility', 100, NULL),
        (11, 'electric_range', NULL, 32), (12, 'base_msrp', NULL, 32), (13, 'legislative_district', 10, NULL),
        (14, 'dol_vehicle_id', NULL, 64), (15, 'electric_utility', 300, NULL)
), cells AS (
    SELECT file_name, line_no, unnest(fields) AS cell, generate_subscripts(fields, 1) AS position FROM data
), faults AS (
    SELECT
        file_name, line_no,
        arg_min(name, position) FILTER (bits IS NOT NULL AND cell <> '' AND (
            NOT regexp_full_match(cell, ' *[+-]?[0-9]+ *')
            OR try_cast(cell AS BIGINT) IS NULL
            OR bits = 32 AND try_cast(cell AS INT) IS NULL
        )) AS bad_number,
        arg_min(name, position) FILTER (length(cell) > width) AS too_long
    FROM cells JOIN declared USING (position)
    GROUP BY file_name, line_no
)
SELECT
    file_name, line_no, line_text, [nullif(field, '') FOR field IN fields] AS cell,
    CASE
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN len(fields) <> 15 THEN 'field_count'
        WHEN bad_number IS NOT NULL THEN 'bad_number'
        WHEN too_long IS NOT NULL THEN 'too_long'
    END AS reason,
    CASE WHEN len(fields) = 15 THEN coalesce(bad_number, too_long) END AS column_name
FROM data LEFT JOIN faults USING (file_name, line_no)

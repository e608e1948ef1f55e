-- uses: raw_file_headers
WITH records AS (
    SELECT file_name, [
        CASE WHEN fields[n] NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN fields[n] END
        FOR n IN kept
    ] AS cell
    FROM csv_lines JOIN raw_file_headers USING (file_name)
    WHERE folder = 'raw' AND line_no <> 1 AND len(kept) = 15 AND len(fields) <= header_columns
)
SELECT
    file_name, cell[1] AS vin, cell[2] AS county, cell[3] AS city, cell[4] AS state, cell[5] AS postal_code,
    cell[6] AS model_year, cell[7] AS make, cell[8] AS model, cell[9] AS electric_vehicle_type,
    cell[10] AS cafv_eligibility, cell[11] AS electric_range, cell[12] AS base_msrp,
    cell[13] AS legislative_district, cell[14] AS dol_vehicle_id, cell[15] AS electric_utility
FROM records

-- uses: described_rows
SELECT
    (row_number() OVER (ORDER BY upper(r.utility_name)))::INT AS utility_key,
    min(r.utility_name) AS utility_name, min(r.utility_name) AS utility_label
FROM described_rows r
GROUP BY upper(r.utility_name)

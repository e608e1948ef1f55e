-- uses: described_rows
-- The rows that become facts, with their names in upper case.
SELECT * REPLACE (
    nullif(upper(trim(vin, ' ')), '') AS vin, upper(county) AS county, upper(city) AS city,
    upper(state) AS state, upper(make) AS make, upper(model) AS model, upper(utility_name) AS utility_name
)
FROM described_rows
WHERE postal_code IS NOT NULL

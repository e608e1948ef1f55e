-- uses: clean_registrations
SELECT
    (row_number() OVER (ORDER BY upper(c.city), upper(c.county), upper(c.state), postal_code NULLS FIRST))::INT
        AS location_key,
    min(c.city) AS city, min(c.county) AS county, min(c.state) AS state, postal_code,
    coalesce(MAP {
        'AZ': 'Arizona', 'CA': 'California', 'CO': 'Colorado', 'FL': 'Florida', 'GA': 'Georgia',
        'HI': 'Hawaii', 'IL': 'Illinois', 'MA': 'Massachusetts', 'MD': 'Maryland', 'MN': 'Minnesota',
        'NC': 'North Carolina', 'NJ': 'New Jersey', 'NV': 'Nevada', 'NY': 'New York', 'OH': 'Ohio',
        'OR': 'Oregon', 'PA': 'Pennsylvania', 'TX': 'Texas', 'VA': 'Virginia', 'WA': 'Washington'
    }[upper(c.state)], min(c.state)) AS state_label
FROM clean_registrations c
GROUP BY upper(c.city), upper(c.county), upper(c.state), postal_code

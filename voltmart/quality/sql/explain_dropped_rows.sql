WITH judged AS (
    SELECT concat_ws(',',
        if(model_year BETWEEN 2000 AND 2023, NULL, 'model_year'),
        if(trim(make, ' ') <> '', NULL, 'make'),
        if(trim(model, ' ') <> '', NULL, 'model'),
        if(trim(county, ' ') <> '', NULL, 'county'),
        if(trim(city, ' ') <> '', NULL, 'city'),
        if(state IS NOT NULL, NULL, 'state'),
        if(regexp_matches(electric_vehicle_type, 'battery|plug-in', 'i'), NULL, 'electric_vehicle_type'),
        if(postal_code IS NOT NULL, NULL, 'postal_code')
    ) AS reasons, *
    FROM staged_registrations
)
SELECT if(reasons = 'postal_code', 'fact', 'clean') AS dropped_at, * FROM judged WHERE reasons <> ''

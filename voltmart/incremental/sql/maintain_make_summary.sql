-- uses: merge_registration_changes
SELECT
    upper(trim(r.make, ' ')) AS make, count(*) AS registrations,
    trunc(avg(electric_range))::BIGINT AS avg_electric_range, max(electric_range) AS max_electric_range
FROM merge_registration_changes r
WHERE model_year BETWEEN 2000 AND 2023 AND state IS NOT NULL AND postal_code IS NOT NULL
    AND trim(r.make, ' ') <> '' AND trim(model, ' ') <> '' AND trim(county, ' ') <> '' AND trim(city, ' ') <> ''
    AND regexp_matches(electric_vehicle_type, 'battery|plug-in', 'i')
GROUP BY 1

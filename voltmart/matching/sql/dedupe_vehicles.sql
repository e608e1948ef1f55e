SELECT *, if(dol_vehicle_id IS NULL, 1, count(*) OVER (PARTITION BY dol_vehicle_id)) AS source_rows
FROM staged_registrations
QUALIFY dol_vehicle_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY dol_vehicle_id
    ORDER BY
        list_count([
            vin, county, city, state, make, model, electric_vehicle_type, cafv_eligibility,
            legislative_district, electric_utility
        ]) + list_count([postal_code, model_year, electric_range, base_msrp]) DESC,
        vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type,
        cafv_eligibility, electric_range, base_msrp, legislative_district, electric_utility
)

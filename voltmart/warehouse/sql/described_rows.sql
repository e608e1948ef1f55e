-- uses: clean_registrations
-- Clean rows with every attribute that follows from a rule.
SELECT
    *,
    if(electric_utility_clean = '', 'Unknown', electric_utility_clean) AS utility_name,
    if(electric_vehicle_type LIKE 'Battery%', 1, 2) AS ev_type_key,
    ['BEV', 'PHEV'][ev_type_key] AS ev_type_code,
    list_position([
        'clean alternative fuel vehicle eligible',
        'not eligible due to low battery range',
        'eligibility unknown as battery range has not been researched'
    ], lower(cafv_eligibility)) AS cafv_key,
    ['Eligible', 'Not Eligible', 'Unknown'][cafv_key] AS cafv_short_label,
    ['yes', 'no', 'unknown'][cafv_key] AS is_eligible,
    model_year_date_key AS date_key,
    (model_year // 10) || '0s' AS decade,
    1 + (model_year > 2010)::INT + (model_year > 2015)::INT + (model_year > 2019)::INT AS era_no,
    [
        'Early Adoption (2000-2010)', 'Growth Phase (2011-2015)',
        'Mainstream Entry (2016-2019)', 'Mass Market (2020-2023)'
    ][era_no] AS ev_era
FROM clean_registrations

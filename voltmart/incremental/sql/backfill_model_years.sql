WITH folded AS (
    SELECT model_year, postal_code, electric_range, model_year BETWEEN 2000 AND 2023 AS was_loaded,
        upper(trim(COLUMNS(['make', 'model', 'city', 'county', 'state', 'electric_utility']), ' '))
    FROM staged_registrations
    WHERE model_year BETWEEN 1998 AND 2024 AND regexp_matches(electric_vehicle_type, 'battery|plug-in', 'i')
), clean AS (
    SELECT *, bool_or(was_loaded) OVER (PARTITION BY make, model)
        AND bool_or(was_loaded) OVER (PARTITION BY city, county, state, postal_code)
        AND bool_or(was_loaded) OVER (PARTITION BY coalesce(nullif(electric_utility, ''), 'UNKNOWN')) AS was_known,
        1 + (model_year > 2010)::INT + (model_year > 2015)::INT + (model_year > 2019)::INT AS era_no
    FROM folded
    WHERE make <> '' AND model <> '' AND county <> '' AND city <> '' AND state IS NOT NULL
)
SELECT
    model_year * 10000 + 101 AS date_key, model_year, (model_year // 10) || '0s' AS decade,
    [
        'Early Adoption (1998-2010)', 'Growth Phase (2011-2015)',
        'Mainstream Entry (2016-2019)', 'Mass Market (2020-2024)'
    ][era_no] AS ev_era,
    if(was_loaded, replace(replace(ev_era, '1998', '2000'), '2024', '2023'), NULL) AS previous_era,
    count(postal_code) AS registrations, count(postal_code) FILTER (NOT was_known) AS new_member_rows,
    trunc(avg(electric_range) FILTER (postal_code IS NOT NULL))::BIGINT AS avg_electric_range
FROM clean
GROUP BY model_year, was_loaded, era_no

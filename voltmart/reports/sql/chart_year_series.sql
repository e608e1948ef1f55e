-- uses: bev_phev_by_year
SELECT model_year, ev_era, ev_type_code AS ev_type, registrations, avg_electric_range AS avg_range
FROM bev_phev_by_year

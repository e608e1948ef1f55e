-- uses: keyed_rows, build_dim_date
SELECT * FROM (
    VALUES
        ('staging', (SELECT count(*) FROM staged_registrations)),
        ('clean', (SELECT count(*) FROM clean_registrations)),
        ('dim_vehicle', (SELECT count(*) FROM build_dim_vehicle)),
        ('dim_location', (SELECT count(*) FROM build_dim_location)),
        ('dim_utility', (SELECT count(*) FROM build_dim_utility)),
        ('dim_date', (SELECT count(*) FROM build_dim_date)),
        ('dim_ev_type', 2),
        ('dim_cafv', 3),
        ('fact', (SELECT count(*) FROM fact_rows))
) counts(table_name, row_count)

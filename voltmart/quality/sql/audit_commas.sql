-- uses: preprocess_raw_extract
UNPIVOT (
    SELECT count(CASE WHEN contains(COLUMNS(* EXCLUDE (
        postal_code, model_year, electric_range, base_msrp, dol_vehicle_id
    )), ',') THEN 1 END)
    FROM preprocess_raw_extract
) ON COLUMNS(*) INTO NAME column_name VALUE comma_rows

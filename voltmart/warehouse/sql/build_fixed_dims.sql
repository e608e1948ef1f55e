-- uses: fact_rows
SELECT members.*, (
    SELECT count(*) FROM fact_rows WHERE member_key = if(table_name = 'dim_cafv', cafv_key, ev_type_key)
) AS fact_rows
FROM (
    VALUES
        ('dim_ev_type', 1, 'BEV', 'Battery Electric Vehicle (BEV)', 'Fully Electric'),
        ('dim_ev_type', 2, 'PHEV', 'Plug-in Hybrid Electric Vehicle (PHEV)', 'Hybrid Electric'),
        ('dim_cafv', 1, 'Eligible', 'Clean Alternative Fuel Vehicle Eligible', 'yes'),
        ('dim_cafv', 2, 'Not Eligible', 'Not eligible due to low battery range', 'no'),
        ('dim_cafv', 3, 'Unknown', 'Eligibility unknown as battery range has not been researched', 'unknown')
) members(table_name, member_key, short_label, full_text, category)

-- uses: clean_registrations
SELECT
    (row_number() OVER (ORDER BY upper(c.make), upper(c.model)))::INT AS vehicle_key,
    min(c.make) AS make, min(c.model) AS model, min(c.make) || ' ' || min(c.model) AS vehicle_label
FROM clean_registrations c
GROUP BY upper(c.make), upper(c.model)

-- uses: spellings, spelling_links
WITH established AS (
    SELECT ['model', make] AS scope, model AS name
    FROM fact_rows
    WHERE vin IS NOT NULL
    GROUP BY make, vin, model
    QUALIFY row_number() OVER (PARTITION BY make, vin ORDER BY count(*) DESC, model) = 1 AND count(*) >= 3
), slips AS (
    SELECT own.scope, own.name, first(other.name ORDER BY other.registrations DESC, other.name) AS usual
    FROM (SELECT * FROM spellings ANTI JOIN established USING (scope, name)) own
    JOIN spelling_links links ON links.scope = own.scope AND links.a = own.name
    JOIN spellings other ON other.scope = links.scope AND other.name = links.b
    WHERE other.registrations >= 5 * own.registrations
    GROUP BY ALL
), direct AS (
    SELECT * FROM slips ANTI JOIN slips onward ON onward.scope = slips.scope AND onward.name = slips.usual
)
SELECT
    scope[2] AS make, name AS model, registrations, coalesce(usual, name) AS usual_model,
    count(*) OVER (PARTITION BY scope, usual_model) AS group_spellings
FROM spellings LEFT JOIN direct USING (scope, name)
WHERE scope[1] = 'model'

-- uses: spellings
-- The pairs of spellings that are one edit apart, in both directions.
WITH edits AS (
    SELECT scope, x.name AS a, y.name AS b
    FROM spellings x JOIN spellings y USING (scope)
    WHERE length(x.name) - length(y.name) IN (0, 1) AND list_bool_or([
        left(x.name, n - 1) || substr(x.name, n + 1) = if(
            length(x.name) = length(y.name), left(y.name, n - 1) || substr(y.name, n + 1), y.name
        )
        FOR n IN range(1, length(x.name) + 1)
    ])
)
SELECT scope, a, b FROM edits UNION ALL SELECT scope, b, a FROM edits

-- uses: spellings, spelling_links
-- Every spelling with the most registered one that a chain of single edits leads to.
WITH RECURSIVE reach AS (
    SELECT scope, name AS a, name AS b FROM spellings
    UNION
    SELECT reach.scope, reach.a, links.b
    FROM reach JOIN spelling_links links ON reach.scope = links.scope AND reach.b = links.a
)
SELECT own.*, first(other.name ORDER BY other.registrations DESC, other.name) AS usual, count(*) AS group_spellings
FROM spellings own
JOIN reach ON reach.scope = own.scope AND reach.a = own.name
JOIN spellings other ON other.scope = reach.scope AND other.name = reach.b
GROUP BY ALL

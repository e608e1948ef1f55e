-- uses: provider_lists
WITH RECURSIVE links AS (
    SELECT DISTINCT a, unnest(providers) AS b FROM (SELECT unnest(providers) AS a, providers FROM provider_lists)
), reach AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), networks AS (
    SELECT a AS provider, min(b) AS network_name, count(*) AS network_providers FROM reach GROUP BY a
), sizes AS (
    SELECT network_name, count(*) AS network_registrations
    FROM provider_lists JOIN networks ON provider = providers[1]
    GROUP BY network_name
)
SELECT * FROM networks JOIN sizes USING (network_name)

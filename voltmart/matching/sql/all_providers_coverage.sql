-- uses: provider_lists
SELECT
    provider, count(*) AS listed_rows, count(*) FILTER (provider = entries[1]) AS first_rows,
    count(*) FILTER (len(providers) = 1) AS sole_rows, sum(1 / len(providers)) AS shared_registrations
FROM (SELECT *, unnest(providers) AS provider FROM provider_lists)
GROUP BY provider

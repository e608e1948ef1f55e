-- uses: spelling_chains
SELECT scope[2] AS state, scope[3] AS county, name AS city, registrations, usual AS usual_city, group_spellings
FROM spelling_chains
WHERE scope[1] = 'city'

SELECT
    [
        upper(regexp_replace(split_part(entry, ',', 1), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        FOR entry IN string_split(electric_utility, '|')
    ] AS entries,
    list_distinct([entry FOR entry IN entries IF entry <> '']) AS providers
FROM raw_registrations
WHERE electric_utility NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)

-- uses: range_clauses
-- A key that sorts like each readable version: its numbers without trailing zeros, then its trial.
WITH split AS (
    SELECT version, string_split(split_part(ltrim(version, 'vV'), '_', 1), '.') AS parts,
           split_part(version, '_', 2) AS trial
    FROM (SELECT version FROM src_provides UNION SELECT version FROM range_clauses)
    WHERE regexp_full_match(version, '[vV]?[0-9]+(\.[0-9]+)*(_[0-9]+)?')
), grouped AS (
    SELECT *, CASE WHEN len(parts) = 2
        THEN parts[1:1] || regexp_extract_all(parts[2] || '00', '...') ELSE parts END AS numbers
    FROM split
)
SELECT version, [
    regexp_replace(array_to_string(
        [printf('/%05d%s', length(ltrim(n, '0')), ltrim(n, '0')) FOR n IN numbers], ''),
        '(/00000)*$', ''),
    if(trial = '', '', printf('%05d%s', length(ltrim(trial, '0')), ltrim(trial, '0')))
] AS place
FROM grouped

WITH tokens AS (
    SELECT line_id, regexp_extract_all(line, '[^ \t]+') AS t
    FROM download_lines WHERE listing = 'packages'
), sound AS (
    SELECT line_id, t[1] AS module, nullif(t[2], 'undef') AS module_version, t[3] AS release,
           regexp_replace(split_part(t[3], '/', 2), '\.(tar\.gz|tar\.bz2|tgz|zip)$', '') AS stem
    FROM tokens WHERE len(t) = 3 AND regexp_full_match(t[3], '[^/]+/[^/]+')
)
SELECT *, if(version IS NULL, stem, left(stem, length(stem) - length(version) - 1)) AS distribution
FROM (SELECT *, nullif(regexp_extract(stem, '(?s)^.*-(v?\d.*)$', 1), '') AS version FROM sound)

-- uses: stage_requires
SELECT version AS raw_version, coalesce(nullif(kept, ''), '0') AS clean_version,
       coalesce(kept = '', false) AS resets_core, count(*) AS row_count,
       count(DISTINCT distribution) AS distributions
FROM (SELECT *, regexp_replace(version, '[^0-9._]', '', 'g') AS kept FROM stage_requires)
WHERE version IS NULL OR left(version, 1) IN ('', '>', 'v', 'V')
GROUP BY ALL

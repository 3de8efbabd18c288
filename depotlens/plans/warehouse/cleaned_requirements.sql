-- uses: stage_requires
SELECT distribution, module, coalesce(nullif(stripped, ''), '0') AS version, phase,
       CASE WHEN stripped = '' THEN 0 ELSE core END AS core
FROM (
    SELECT *, CASE WHEN left(version, 1) IN ('>', 'v', 'V')
                   THEN regexp_replace(version, '[^0-9._]', '', 'g') ELSE version END AS stripped
    FROM stage_requires)

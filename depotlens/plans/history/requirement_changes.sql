-- uses: release_history
WITH required AS (
    SELECT release, module, phase, max(coalesce(nullif(
        if(left(version, 1) IN ('>', 'v', 'V'),
           regexp_replace(version, '[^0-9._]', '', 'g'), version),
        ''), '0')) AS version
    FROM src_meta_dependency WHERE release || module || phase IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT release, distribution,
           lag(release) OVER (PARTITION BY distribution ORDER BY ordinal) AS previous_release
    FROM release_history SEMI JOIN required USING (release)
    QUALIFY previous_release IS NOT NULL
), sides AS (
    SELECT s.*, module, phase, NULL AS old_version, version AS new_version
    FROM steps s JOIN required r ON r.release = s.release
    UNION ALL
    SELECT s.*, module, phase, version, NULL
    FROM steps s JOIN required r ON r.release = s.previous_release
)
SELECT release, module, phase, distribution, previous_release,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN count(new_version) = 1 THEN 'added'
            ELSE 'removed' END AS change,
       max(old_version) AS old_version, max(new_version) AS new_version
FROM sides
GROUP BY release, module, phase, distribution, previous_release
HAVING max(sides.old_version) IS DISTINCT FROM max(sides.new_version)

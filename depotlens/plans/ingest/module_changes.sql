-- uses: build_module, build_package_index, build_requires
WITH compared AS (
    SELECT module,
           CASE WHEN o.module IS NULL THEN 'added'
                WHEN n.module IS NULL THEN 'removed'
                WHEN o.distribution <> n.distribution THEN 'moved'
                WHEN o.version IS DISTINCT FROM n.module_version THEN 'version' END AS change,
           o.distribution AS old_distribution, n.distribution AS new_distribution,
           o.version AS old_version, n.module_version AS new_version
    FROM build_module o FULL JOIN build_package_index n USING (module)
)
SELECT *, (SELECT count(DISTINCT distribution) FROM build_requires r WHERE r.module = c.module)
    AS required_by
FROM compared c WHERE change IS NOT NULL

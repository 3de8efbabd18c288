-- uses: transitive_closure, runtime_closure, build_module
SELECT root AS distribution, count(r.distance) AS runtime_distributions,
       coalesce(sum(modules) FILTER (r.distance IS NOT NULL), 0)::BIGINT AS runtime_modules,
       count(*) - count(r.distance) AS install_only
FROM transitive_closure
LEFT JOIN runtime_closure r USING (root, node)
LEFT JOIN (SELECT distribution AS node, count(*) AS modules FROM build_module GROUP BY ALL)
    USING (node)
GROUP BY root

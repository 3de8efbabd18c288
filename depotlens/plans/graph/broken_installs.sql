-- uses: transitive_closure, unmet_requirements
SELECT root AS distribution, count(DISTINCT module) AS missing_count, min(distance) AS distance,
       first(module ORDER BY distance, module) AS first_missing
FROM transitive_closure JOIN unmet_requirements u ON u.distribution = node
GROUP BY root

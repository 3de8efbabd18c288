-- uses: runtime_closure, apply_meta
SELECT root AS distribution, license, count(*) AS dependencies,
       first(node ORDER BY distance, node) AS nearest, min(distance) AS distance
FROM runtime_closure JOIN apply_meta m ON m.distribution = node
WHERE distance > 0
GROUP BY root, license

-- uses: transitive_closure
SELECT root AS distribution, count(*) AS changed_count,
       first(node ORDER BY distance, node) AS nearest, min(distance) AS distance
FROM transitive_closure
WHERE node IN (SELECT dist FROM src_uploads WHERE released >= epoch(DATE '2024-12-01'))
GROUP BY root

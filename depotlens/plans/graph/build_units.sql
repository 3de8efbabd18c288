-- uses: transitive_closure
SELECT a.root AS distribution, min(a.node) AS unit, count(*) AS size
FROM transitive_closure a JOIN transitive_closure b ON b.root = a.node AND b.node = a.root
GROUP BY a.root

-- uses: transitive_closure, graph_edges
WITH RECURSIVE without_edge (src, dst, node) AS (
    SELECT src, dst, src FROM graph_edges
    UNION
    SELECT w.src, w.dst, e.dst FROM without_edge w JOIN graph_edges e ON e.src = w.node
    WHERE NOT (e.src = w.src AND e.dst = w.dst)
), sizes AS (
    SELECT root, count(*) AS size FROM transitive_closure GROUP BY root
)
SELECT src AS distribution, dst AS dependency, below.size AS brings, own.size - remaining AS saved
FROM (SELECT src, dst, count(*) AS remaining FROM without_edge GROUP BY ALL)
JOIN sizes own ON own.root = src
JOIN sizes below ON below.root = dst

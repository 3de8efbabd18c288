-- uses: graph_edges
SELECT e.*, back.src IS NOT NULL AS mutual
FROM graph_edges e LEFT JOIN graph_edges back ON back.src = e.dst AND back.dst = e.src

-- uses: indexed, graph_edges
SELECT distribution,
       coalesce((SELECT list(src ORDER BY src) FROM graph_edges WHERE dst = distribution), [])
           AS dependents,
       (SELECT count(*) FROM graph_edges WHERE dst = distribution) AS dependent_count,
       (SELECT count(*) FROM graph_edges WHERE src = distribution) AS dependency_count
FROM indexed

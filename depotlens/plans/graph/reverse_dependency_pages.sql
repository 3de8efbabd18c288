-- uses: graph_edges
SELECT dst AS distribution, page, list(src ORDER BY src) AS dependents
FROM (
    SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) + 99) // 100 AS page
    FROM graph_edges)
GROUP BY ALL

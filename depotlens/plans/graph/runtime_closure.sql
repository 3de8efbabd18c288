-- uses: indexed, graph_edges
WITH RECURSIVE reached (root, node, distance) USING KEY (root, node) AS (
    SELECT distribution, distribution, 0::BIGINT FROM indexed
    UNION ALL
    SELECT DISTINCT r.root, e.dst, r.distance + 1
    FROM reached r
    JOIN graph_edges e ON e.src = r.node AND e.runtime
    ANTI JOIN recurring.reached known ON known.root = r.root AND known.node = e.dst
)
SELECT * FROM reached

-- uses: transitive_closure, graph_edges
WITH RECURSIVE chains (distribution, target, depth, path) AS (
    (SELECT root, node, distance, [root] FROM transitive_closure WHERE distance > 0
     QUALIFY row_number() OVER (PARTITION BY root ORDER BY distance DESC, node) = 1)
    UNION ALL
    SELECT distribution, target, depth, list_append(path, min(dst))
    FROM chains
    JOIN graph_edges ON src = path[-1]
    SEMI JOIN transitive_closure ON root = dst AND node = target AND distance = depth - len(path)
    GROUP BY distribution, target, depth, path
)
SELECT * FROM chains WHERE path[-1] = target

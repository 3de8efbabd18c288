-- uses: exclude_name_prefixes, graph_edges
WITH RECURSIVE reached (root, node) AS (
    SELECT distribution, distribution FROM exclude_name_prefixes
    UNION
    SELECT root, dst FROM reached JOIN graph_edges ON src = node
    WHERE dst IN (SELECT distribution FROM exclude_name_prefixes)
)
SELECT root AS distribution, count(*) AS weight FROM reached GROUP BY root

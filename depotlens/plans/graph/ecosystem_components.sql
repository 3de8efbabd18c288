-- uses: indexed, graph_edges
WITH RECURSIVE labels (distribution, component) USING KEY (distribution) AS (
    SELECT distribution, distribution FROM indexed
    UNION ALL
    SELECT dst, min(l.component)
    FROM labels l
    JOIN (SELECT src, dst FROM graph_edges UNION SELECT dst, src FROM graph_edges)
        ON src = l.distribution
    JOIN recurring.labels known ON known.distribution = dst
    GROUP BY dst HAVING min(l.component) < min(known.component)
)
SELECT *, count(*) OVER (PARTITION BY component) AS size FROM labels

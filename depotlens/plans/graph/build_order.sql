-- uses: build_units, graph_edges
WITH RECURSIVE between_units AS MATERIALIZED (
    SELECT a.unit AS src, b.unit AS dst
    FROM graph_edges e
    JOIN build_units a ON a.distribution = e.src
    JOIN build_units b ON b.distribution = e.dst
    GROUP BY ALL HAVING bool_and(a.unit <> b.unit)
), heights (unit, height) AS (
    SELECT unit, 0::BIGINT FROM build_units
    UNION
    SELECT src, height + 1 FROM heights JOIN between_units ON dst = unit
)
SELECT distribution, unit, max(height) AS wave
FROM build_units JOIN heights USING (unit) GROUP BY ALL

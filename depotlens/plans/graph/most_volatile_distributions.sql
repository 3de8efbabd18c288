-- uses: volatility, indexed, graph_edges
SELECT row_number() OVER (ORDER BY v.volatility DESC, distribution) AS position,
       distribution, author, v.volatility,
       (SELECT count(*) FROM graph_edges WHERE dst = v.distribution) AS direct_dependents
FROM volatility v JOIN indexed USING (distribution)
QUALIFY position <= 100

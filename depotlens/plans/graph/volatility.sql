-- uses: transitive_closure
SELECT node AS distribution, count(*) - 1 AS volatility FROM transitive_closure GROUP BY node

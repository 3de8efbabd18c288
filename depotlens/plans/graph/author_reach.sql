-- uses: transitive_closure, indexed
SELECT owned.author, count(DISTINCT node) AS distributions,
       count(DISTINCT root) FILTER (dependent.author <> owned.author) AS dependents,
       count(DISTINCT dependent.author) - 1 AS dependent_authors
FROM transitive_closure
JOIN indexed owned ON owned.distribution = node
JOIN indexed dependent ON dependent.distribution = root
GROUP BY owned.author

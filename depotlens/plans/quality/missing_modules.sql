-- uses: unmet_requirements, indexed
SELECT module, count(DISTINCT distribution) AS distributions,
       count(DISTINCT distribution) FILTER (phase = 'runtime') AS runtime_distributions,
       count(DISTINCT author) AS authors, min(distribution) AS example
FROM unmet_requirements JOIN indexed USING (distribution)
GROUP BY module

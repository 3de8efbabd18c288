-- uses: build_author, build_distribution, build_module
-- uses: build_requires, build_dependency, build_ticket
SELECT 'author' AS table_name, [author] AS key, author || name IS NULL AS incomplete
FROM build_author
UNION ALL
SELECT 'distribution', [distribution],
       distribution || author || release || meta || ratings || weight || volatility IS NULL
FROM build_distribution
UNION ALL
SELECT 'module', [module], module || distribution IS NULL FROM build_module
UNION ALL
SELECT 'requires', [distribution, module, phase], distribution || module || phase IS NULL
FROM build_requires
UNION ALL
SELECT 'dependency', [distribution, dependency, phase], distribution || dependency || phase IS NULL
FROM build_dependency
UNION ALL
SELECT 'ticket', [id::VARCHAR], subject || created || updated IS NULL FROM build_ticket

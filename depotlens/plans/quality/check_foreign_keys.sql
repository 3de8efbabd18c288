-- uses: indexed, build_author, build_module, build_requires, build_dependency, build_ticket
WITH children (child_table, child_column, parent, missing_value) AS (
    SELECT 'distribution', 'author', 'author', author FROM indexed
    UNION ALL
    SELECT 'module', 'distribution', 'distribution', distribution FROM build_module
    UNION ALL
    SELECT 'requires', 'distribution', 'distribution', distribution FROM build_requires
    UNION ALL
    SELECT 'requires', 'module', 'module', module FROM build_requires
    UNION ALL
    SELECT 'dependency', 'distribution', 'distribution', distribution FROM build_dependency
    UNION ALL
    SELECT 'dependency', 'dependency', 'distribution', dependency FROM build_dependency
    UNION ALL
    SELECT 'ticket', 'distribution', 'distribution', distribution FROM build_ticket
), parents (parent, missing_value) AS (
    SELECT 'author', author FROM build_author
    UNION ALL
    SELECT 'module', module FROM build_module
    UNION ALL
    SELECT 'distribution', distribution FROM indexed
)
SELECT child_table, child_column, missing_value, count(*) AS row_count
FROM children ANTI JOIN parents USING (parent, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL

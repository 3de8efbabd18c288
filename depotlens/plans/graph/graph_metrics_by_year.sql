-- uses: kept_uploads, indexed, build_module, exclude_name_prefixes
WITH RECURSIVE vertices AS MATERIALIZED (
    SELECT year::INTEGER AS year, distribution, release,
           distribution IN (SELECT distribution FROM exclude_name_prefixes) AS weighted
    FROM kept_uploads
    SEMI JOIN indexed USING (distribution)
    JOIN range(2010, 2025) years (year) ON year(uploaded) <= year
    QUALIFY row_number() OVER (
        PARTITION BY year, distribution ORDER BY released DESC, release DESC) = 1
), needs AS MATERIALIZED (
    SELECT DISTINCT year, v.distribution AS src, m.distribution AS dst
    FROM vertices v JOIN src_meta_dependency USING (release) JOIN build_module m USING (module)
), edges AS MATERIALIZED (
    SELECT n.*, weighted FROM needs n JOIN vertices v ON v.year = n.year AND v.distribution = dst
), reached (year, root, node, weighted) AS (
    SELECT year, distribution, distribution, weighted FROM vertices
    UNION
    SELECT r.year, root, dst, r.weighted AND e.weighted
    FROM reached r JOIN edges e ON e.year = r.year AND src = node
)
SELECT year, distribution, release, weight, volatility
FROM vertices
JOIN (
    SELECT year, root AS distribution, count(*) FILTER (weighted) AS weight
    FROM reached GROUP BY ALL
) USING (year, distribution)
JOIN (
    SELECT year, node AS distribution, count(DISTINCT root) - 1 AS volatility
    FROM reached GROUP BY ALL
) USING (year, distribution)

WITH keyed (table_name, key, rest) AS (
    SELECT 'src_uploads', [author, filename], [dist, version, released::VARCHAR] FROM src_uploads
    UNION ALL
    SELECT 'src_testers', [dist, version], [pass, fail, na, "unknown"]::VARCHAR[] FROM src_testers
    UNION ALL
    SELECT 'src_meta_dependency', [release, module, phase], [version, core::VARCHAR]
    FROM src_meta_dependency
    UNION ALL
    SELECT 'src_meta_distribution', [release], [meta::VARCHAR, meta_license]
    FROM src_meta_distribution
    UNION ALL
    SELECT 'src_ratings', [distribution], [rating, review_count::VARCHAR] FROM src_ratings
)
SELECT table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
       count(*) AS row_count, count(DISTINCT rest) AS variants
FROM keyed
WHERE list_count(key) = len(key)
GROUP BY ALL
HAVING count(*) > 1

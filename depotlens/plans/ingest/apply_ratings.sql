-- uses: indexed, read_ratings
WITH updates AS (
    SELECT distribution, NULL AS rating, 0 AS ratings, 'none' AS origin, [0, 0] AS applied
    FROM indexed
    UNION ALL
    SELECT distribution, rating, review_count, 'loaded', [1, seq] FROM src_ratings
    UNION ALL
    SELECT distribution, rating, review_count, 'download', [2, line_id] FROM read_ratings
)
SELECT distribution, rating, ratings, origin
FROM updates SEMI JOIN indexed USING (distribution)
QUALIFY row_number() OVER (PARTITION BY distribution ORDER BY applied DESC) = 1

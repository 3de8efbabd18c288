WITH names AS (
    SELECT *, translate(
        dist_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM src_dists
), gapped AS MATERIALIZED (
    -- What stands before and after one character, or before and after a place between two.
    SELECT *, substring(name, 1, kept) AS head, substring(name, kept + 1 + skipped) AS tail
    FROM (SELECT *, unnest(range(length(name) + 1)) AS kept FROM names),
         (VALUES (0), (1)) t (skipped)
)
SELECT least(a.dist_name, b.dist_name) AS name_a, greatest(a.dist_name, b.dist_name) AS name_b,
       (a.name <> b.name)::BIGINT AS distance, a.auth_id = b.auth_id AS same_author
FROM gapped a JOIN gapped b ON a.head = b.head AND a.tail = b.tail AND a.dist_id < b.dist_id
GROUP BY 1, 2, 3, 4, a.dist_id, b.dist_id

WITH sets AS MATERIALIZED (
    SELECT id, distribution,
           list_distinct(
               [lower(word) FOR word IN regexp_extract_all(subject, '[A-Za-z0-9]+')]) AS words
    FROM src_tickets
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, a.distribution,
           len(list_intersect(a.words, b.words)) AS shared,
           len(a.words) + len(b.words) AS total
    FROM sets a JOIN sets b ON a.distribution = b.distribution AND a.id < b.id
)
SELECT id_a, id_b, distribution, shared / (total - shared) AS similarity
FROM pairs WHERE shared > 0 AND 5 * shared >= 4 * (total - shared)

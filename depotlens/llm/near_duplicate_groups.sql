WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT a.doc_id, concat_ws(' ', a.word, b.word) AS shingle
    FROM placed a LEFT JOIN placed b ON a.doc_id = b.doc_id AND b.place = a.place + 1
    WHERE b.word IS NOT NULL OR a.place = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY src, dst, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept
FROM reached
GROUP BY doc_id

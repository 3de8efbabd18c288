SELECT make_timestamp(released * 1000000)::DATE AS day, count(*) AS row_count,
       count(DISTINCT author || '/' || filename) AS releases, count(DISTINCT author) AS authors
FROM src_uploads
WHERE author || filename || released IS NOT NULL
GROUP BY ALL

SELECT author, filename, count(*) AS row_count, author || '/' || filename AS release
FROM src_uploads GROUP BY ALL

SELECT author || '/' || filename AS release, dist AS distribution, version, author, released,
       DATE '1970-01-01' + CAST(floor(released / 86400) AS INTEGER) AS uploaded
FROM src_uploads
WHERE author IS NOT NULL AND filename IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY author || '/' || filename
    ORDER BY length(dist) NULLS LAST, released NULLS LAST, dist, version NULLS LAST, author) = 1

-- uses: kept_uploads
SELECT release, distribution, version, author, row_number() OVER w AS ordinal,
       released AS valid_from, lead(released) OVER w AS valid_to,
       author <> lag(author, 1, author) OVER w AS handover
FROM kept_uploads
WHERE distribution IS NOT NULL AND released IS NOT NULL
WINDOW w AS (PARTITION BY distribution ORDER BY released, release)

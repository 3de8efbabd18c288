WITH marked AS (
    SELECT *, coalesce(
        released - lag(released) OVER (PARTITION BY author ORDER BY released) >= 3600, true
    ) AS opens
    FROM src_uploads WHERE author || filename || released IS NOT NULL
)
SELECT author, min(released) AS first_released, max(released) AS last_released,
       count(DISTINCT filename) AS releases
FROM (SELECT *, count_if(opens) OVER (PARTITION BY author ORDER BY released) AS session FROM marked)
GROUP BY author, session
HAVING count(DISTINCT filename) >= 2

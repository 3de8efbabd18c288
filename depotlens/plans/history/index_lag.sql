-- uses: indexed, kept_uploads
WITH listed AS MATERIALIZED (
    SELECT i.distribution, release, released FROM indexed i JOIN kept_uploads USING (release)
)
SELECT distribution, l.release AS indexed_release, count(*) AS newer_releases,
       last(u.release ORDER BY u.released, u.release) AS latest_release,
       max(u.released - l.released) AS lag_seconds
FROM listed l JOIN kept_uploads u USING (distribution)
WHERE u.released > l.released
GROUP BY ALL

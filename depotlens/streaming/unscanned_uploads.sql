-- uses: last_scans
SELECT release,
       CASE WHEN s.release IS NULL THEN 'unscanned' WHEN u.release IS NULL THEN 'no_upload'
            ELSE 'matched' END AS state,
       first_released, meta
FROM (
    SELECT author || '/' || filename AS release, min(released) AS first_released
    FROM src_uploads WHERE author || filename IS NOT NULL GROUP BY ALL
) u
FULL JOIN last_scans s USING (release)

-- uses: indexed, last_scans
SELECT distribution, release, if(seq IS NULL, 0, meta) AS meta, meta_license AS license
FROM indexed LEFT JOIN last_scans USING (release)

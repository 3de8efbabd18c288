-- uses: indexed, stage_uploads
SELECT distribution, release, uploaded FROM indexed LEFT JOIN stage_uploads USING (release)

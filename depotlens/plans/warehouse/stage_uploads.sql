-- uses: kept_uploads
SELECT release, distribution || ' ' || version AS dist_version, uploaded FROM kept_uploads

SELECT dist AS distribution, author || '/' || filename AS release, version, released
FROM src_uploads
WHERE dist || author || filename || released IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dist ORDER BY released DESC, seq DESC) = 1

-- uses: timed_tickets
WITH times (source, newest, max_age_seconds) AS (
    SELECT 'uploads', max(released), 3600::BIGINT FROM src_uploads
    UNION ALL
    SELECT 'tickets', epoch(max(updated_at))::BIGINT, 3600 FROM timed_tickets
    UNION ALL
    SELECT 'testers', max(released), 3600
    FROM src_uploads SEMI JOIN src_testers USING (dist, version)
    UNION ALL
    SELECT 'metadata', max(released), 60
    FROM src_uploads SEMI JOIN src_meta_distribution ON release = author || '/' || filename
)
SELECT source, newest, age / 86400 AS age_days, max_age_seconds, age > max_age_seconds AS stale
FROM (SELECT *, epoch(DATE '2025-01-01') - newest AS age FROM times)

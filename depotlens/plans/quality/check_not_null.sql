-- uses: timed_tickets
WITH counts (table_name, column_name, null_count, unreadable_count) AS (
    SELECT 'src_auths', 'fullname', count(*) - count(fullname), 0 FROM src_auths
    UNION ALL
    SELECT 'src_tickets', 'distribution', count(*) - count(distribution), 0 FROM src_tickets
    UNION ALL
    SELECT 'src_tickets', 'subject', count(*) - count(subject), 0 FROM src_tickets
    UNION ALL
    SELECT 'src_tickets', 'status', count(*) - count(status), 0 FROM src_tickets
    UNION ALL
    SELECT 'src_tickets', 'created', count(*) - count(created), count(created) - count(created_at)
    FROM timed_tickets
    UNION ALL
    SELECT 'src_tickets', 'updated', count(*) - count(updated), count(updated) - count(updated_at)
    FROM timed_tickets
    UNION ALL
    SELECT 'src_meta_dependency', 'release', count(*) - count(release), 0 FROM src_meta_dependency
    UNION ALL
    SELECT 'src_meta_dependency', 'module', count(*) - count(module), 0 FROM src_meta_dependency
    UNION ALL
    SELECT 'src_meta_dependency', 'phase', count(*) - count(phase), 0 FROM src_meta_dependency
    UNION ALL
    SELECT 'src_meta_distribution', 'meta', count(*) - count(meta), 0 FROM src_meta_distribution
    UNION ALL
    SELECT 'src_ratings', 'review_count', count(*) - count(review_count), 0 FROM src_ratings
)
SELECT *, null_count = 0 AND unreadable_count = 0 AS passed FROM counts

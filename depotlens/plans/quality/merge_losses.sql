-- uses: indexed
WITH judged (source, matched, outcome) AS (
    SELECT 'src_auths', true, 'used' FROM src_auths
    UNION ALL
    SELECT 'src_dists', auth_id IN (SELECT auth_id FROM src_auths), 'used' FROM src_dists
    UNION ALL
    SELECT 'src_mods', dist_id IN (SELECT dist_id FROM src_dists), 'used' FROM src_mods
    UNION ALL
    SELECT 'src_uploads', author || '/' || filename IN (SELECT release FROM indexed),
           if(row_number() OVER (PARTITION BY author || '/' || filename) = 1, 'used', 'superseded')
    FROM src_uploads
    UNION ALL
    SELECT 'src_testers',
           EXISTS (FROM indexed i WHERE i.distribution = t.dist AND i.version = t.version), 'used'
    FROM src_testers t
    UNION ALL
    SELECT 'src_tickets', distribution IN (SELECT distribution FROM indexed),
           if(status NOT IN ('resolved', 'rejected'), 'used', 'closed')
    FROM src_tickets
    UNION ALL
    SELECT 'src_meta_dependency', release IN (SELECT release FROM indexed), 'used'
    FROM src_meta_dependency
    UNION ALL
    SELECT 'src_meta_distribution', release IN (SELECT release FROM indexed),
           if(row_number() OVER (PARTITION BY release) = 1, 'used', 'superseded')
    FROM src_meta_distribution
    UNION ALL
    SELECT 'src_ratings', distribution IN (SELECT distribution FROM indexed),
           if(row_number() OVER (PARTITION BY distribution) = 1, 'used', 'superseded')
    FROM src_ratings
)
SELECT source, if(matched, outcome, 'unmatched') AS outcome, count(*) AS row_count
FROM judged GROUP BY 1, 2

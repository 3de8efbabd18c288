-- uses: indexed, listed_distributions
SELECT distribution,
       CASE WHEN o.release IS NULL THEN 'insert'
            WHEN n.release IS NULL THEN 'delete'
            WHEN o.release = n.release AND o.version IS NOT DISTINCT FROM n.version THEN 'keep'
            ELSE 'update' END AS action,
       o.version AS old_version, o.release AS old_release,
       n.version AS new_version, n.release AS new_release
FROM indexed o
FULL JOIN (SELECT * FROM listed_distributions WHERE author_name IS NOT NULL) n USING (distribution)

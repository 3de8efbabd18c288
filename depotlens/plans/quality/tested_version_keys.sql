SELECT dist, version, count(*) AS row_count, dist || ' ' || version AS dist_version
FROM src_testers GROUP BY ALL

SELECT dist AS distribution, version, time, fail, reports
FROM (
    SELECT dist, version, sum(coalesce(fail, 0))::BIGINT AS fail,
           sum(coalesce(pass, 0) + coalesce(fail, 0))::BIGINT AS reports
    FROM src_testers GROUP BY dist, version)
JOIN (SELECT dist, version, min(released) AS time FROM src_uploads GROUP BY ALL)
    USING (dist, version)
WHERE time IS NOT NULL AND reports >= 10

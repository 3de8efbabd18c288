-- uses: indexed
SELECT distribution, coalesce(sum(pass), 0)::BIGINT AS pass, coalesce(sum(fail), 0)::BIGINT AS fail
FROM indexed i LEFT JOIN src_testers t ON t.dist = i.distribution AND t.version = i.version
GROUP BY distribution

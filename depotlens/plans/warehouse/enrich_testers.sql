-- uses: indexed
SELECT distribution, i.version, pass, fail, "unknown", na
FROM indexed i LEFT JOIN src_testers t ON t.dist = i.distribution AND t.version = i.version

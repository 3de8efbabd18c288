-- uses: stage_distribution
SELECT * FROM stage_distribution
WHERE NOT regexp_matches(distribution, '^([Tt][Aa][Ss][Kk]|[Aa][Cc][Mm][Ee])-')

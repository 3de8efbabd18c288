-- uses: indexed, apply_meta
SELECT ['both', 'namespace', 'license', 'all'][grouping(namespace, license) + 1] AS level,
       namespace, license, count(*) AS distributions, count(DISTINCT author) AS authors,
       count(*) FILTER (meta = 1) AS with_meta
FROM (
    SELECT split_part(distribution, '-', 1) AS namespace, license, author, meta
    FROM indexed JOIN apply_meta USING (distribution))
GROUP BY CUBE (namespace, license)

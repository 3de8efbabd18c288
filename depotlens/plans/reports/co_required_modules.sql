-- uses: build_requires
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY module) AS users
    FROM (SELECT DISTINCT distribution, module FROM build_requires WHERE module IS NOT NULL)
)
SELECT a.module AS module_a, b.module AS module_b, count(*) AS together,
       count(*) * (SELECT count(DISTINCT distribution) FROM sets) / (a.users * b.users) AS lift
FROM sets a JOIN sets b ON a.distribution = b.distribution AND a.module < b.module
GROUP BY a.module, b.module, a.users, b.users
HAVING count(*) >= 5

-- uses: build_requires
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY distribution) AS size
    FROM (
        SELECT DISTINCT distribution, module
        FROM build_requires ANTI JOIN core_modules USING (module)
        WHERE module IS NOT NULL)
    QUALIFY size >= 4
)
SELECT a.distribution AS distribution_a, b.distribution AS distribution_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.module = b.module AND a.distribution < b.distribution
GROUP BY a.distribution, b.distribution, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))

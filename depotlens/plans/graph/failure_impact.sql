-- uses: volatility, indexed_test_totals
SELECT row_number() OVER (ORDER BY fail * v.volatility DESC, distribution) AS position,
       distribution, fail, v.volatility, fail * v.volatility AS impact
FROM volatility v JOIN indexed_test_totals USING (distribution)
WHERE fail * v.volatility > 0
QUALIFY position <= 100

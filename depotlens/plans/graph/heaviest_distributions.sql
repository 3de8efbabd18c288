-- uses: weight, indexed
SELECT row_number() OVER (ORDER BY w.weight DESC, distribution) AS position,
       distribution, author, w.weight
FROM weight w JOIN indexed USING (distribution)
QUALIFY position <= 100

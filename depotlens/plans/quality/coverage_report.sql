-- uses: enrich_uploaded, apply_meta, last_ratings
SELECT count(*) AS distributions, count(uploaded) AS with_uploaded,
       count(*) FILTER (meta = 1) AS with_meta, count(rating) AS with_rating
FROM enrich_uploaded
JOIN apply_meta USING (distribution)
LEFT JOIN last_ratings USING (distribution)

-- uses: indexed, enrich_uploaded, enrich_testers, apply_meta, last_ratings, apply_graph_metrics
SELECT distribution, i.version, author, meta, license, i.release, uploaded,
       pass, fail, "unknown", na, rating, if(r.seq IS NULL, 0, review_count) AS ratings,
       weight, volatility
FROM indexed i
JOIN enrich_uploaded USING (distribution)
JOIN enrich_testers USING (distribution)
JOIN apply_meta USING (distribution)
JOIN apply_graph_metrics USING (distribution)
LEFT JOIN last_ratings r USING (distribution)

-- uses: build_author, indexed, indexed_test_totals, open_ticket_counts, enrich_uploaded
SELECT author, name, count(id) AS distributions, coalesce(sum(modules), 0)::BIGINT AS modules,
       coalesce(sum(open_tickets), 0)::BIGINT AS open_tickets,
       coalesce(sum(pass), 0)::BIGINT AS pass, coalesce(sum(fail), 0)::BIGINT AS fail,
       max(uploaded) AS last_uploaded
FROM build_author
LEFT JOIN indexed USING (author)
LEFT JOIN (SELECT dist_id AS id, count(*) AS modules FROM src_mods GROUP BY ALL) USING (id)
LEFT JOIN open_ticket_counts USING (distribution)
LEFT JOIN indexed_test_totals USING (distribution)
LEFT JOIN enrich_uploaded USING (distribution)
GROUP BY author, name

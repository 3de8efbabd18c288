-- uses: transitive_closure, indexed_test_totals, open_ticket_counts
SELECT root AS distribution, count(*) AS members, count(*) - count(rate) AS untested,
       product(rate) AS pass_chance,
       first(node ORDER BY rate, node) FILTER (rate IS NOT NULL) AS weakest,
       sum(open_tickets)::BIGINT AS open_tickets
FROM transitive_closure
JOIN (
    SELECT distribution AS node, if(pass + fail > 0, pass / (pass + fail), NULL) AS rate,
           open_tickets
    FROM indexed_test_totals JOIN open_ticket_counts USING (distribution)
) USING (node)
GROUP BY root

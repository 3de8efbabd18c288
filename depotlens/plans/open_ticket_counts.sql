-- uses: indexed, build_ticket
SELECT distribution, count(t.id) AS open_tickets
FROM indexed LEFT JOIN build_ticket t USING (distribution)
GROUP BY distribution

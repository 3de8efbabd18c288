-- uses: volatility, indexed, open_ticket_counts
SELECT distribution, author, v.volatility, last_upload, open_tickets
FROM volatility v
JOIN indexed USING (distribution)
JOIN open_ticket_counts USING (distribution)
JOIN (
    SELECT dist AS distribution, make_timestamp(max(released) * 1000000)::DATE AS last_upload
    FROM src_uploads GROUP BY dist
) USING (distribution)
WHERE v.volatility >= 10 AND last_upload < DATE '2022-01-01'

-- uses: indexed
SELECT * FROM src_tickets SEMI JOIN indexed USING (distribution)

SELECT * FROM src_tickets WHERE status NOT IN ('resolved', 'rejected')

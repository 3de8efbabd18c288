-- uses: cleaned_tickets
SELECT * FROM cleaned_tickets WHERE status NOT IN ('resolved', 'rejected')

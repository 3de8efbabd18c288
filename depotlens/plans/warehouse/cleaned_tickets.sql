-- uses: indexed, timed_tickets
SELECT id, distribution, subject, status, coalesce(severity, 'normal') AS severity,
       created_at::DATE AS created, updated_at::DATE AS updated
FROM timed_tickets SEMI JOIN indexed USING (distribution)

-- uses: cleaned_tickets
SELECT distribution, count(*) FILTER (NOT faulty) AS open_tickets,
       count(*) FILTER (NOT faulty AND severity = 'critical') AS critical,
       count(*) FILTER (faulty) AS quarantined, max(updated) FILTER (NOT faulty) AS last_updated
FROM (SELECT *, subject || created || updated IS NULL AS faulty FROM cleaned_tickets)
WHERE faulty OR status NOT IN ('resolved', 'rejected')
GROUP BY distribution

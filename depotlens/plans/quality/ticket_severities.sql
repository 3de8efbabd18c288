SELECT severity, count(*) AS row_count, coalesce(severity, 'normal') AS stored_severity
FROM src_tickets GROUP BY ALL

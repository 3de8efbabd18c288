-- uses: timed_tickets
SELECT text, count(*) AS row_count, instant::DATE AS day
FROM (
    SELECT unnest([created, updated]) AS text, unnest([created_at, updated_at]) AS instant
    FROM timed_tickets)
GROUP BY ALL

-- uses: build_ticket
SELECT distribution, severity, count(*) AS tickets, min(created) AS oldest,
       avg(DATE '2025-01-01' - created) AS mean_age_days,
       count(*) FILTER (updated < DATE '2024-01-01') AS idle
FROM build_ticket GROUP BY ALL

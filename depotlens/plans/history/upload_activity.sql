-- uses: kept_uploads
WITH dated AS (
    SELECT date_trunc('month', uploaded)::DATE AS month, distribution, author,
           uploaded = min(uploaded) OVER (PARTITION BY distribution) AS first_of_distribution,
           uploaded = min(uploaded) OVER (PARTITION BY author) AS first_of_author
    FROM kept_uploads WHERE released IS NOT NULL
)
SELECT month, count(*) AS releases, count(DISTINCT distribution) AS distributions,
       count(DISTINCT author) AS authors,
       count(DISTINCT distribution) FILTER (first_of_distribution) AS new_distributions,
       count(DISTINCT author) FILTER (first_of_author) AS new_authors,
       (sum(count(*)) OVER (ORDER BY month))::BIGINT AS total_releases
FROM dated GROUP BY month

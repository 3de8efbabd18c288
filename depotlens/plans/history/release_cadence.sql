-- uses: release_history
SELECT distribution, count(*) AS releases, count(DISTINCT author) AS authors,
       make_timestamp(min(valid_from) * 1000000)::DATE AS first_upload,
       make_timestamp(max(valid_from) * 1000000)::DATE AS last_upload,
       median((valid_to - valid_from) / 86400) AS median_gap_days,
       max((valid_to - valid_from) / 86400) AS longest_gap_days
FROM release_history GROUP BY distribution

-- uses: timed_tickets, kept_uploads
SELECT id, t.distribution, release, epoch(created_at)::BIGINT - released AS seconds_after
FROM timed_tickets t
LEFT JOIN kept_uploads u ON u.distribution = t.distribution AND released <= epoch(created_at)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY released DESC, release DESC) = 1

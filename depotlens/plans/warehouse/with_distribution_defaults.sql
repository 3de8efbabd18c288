-- uses: stage_distribution
SELECT *, 0::BIGINT AS meta, NULL::VARCHAR AS license, NULL::VARCHAR AS rating,
       0::BIGINT AS ratings, 0::BIGINT AS weight, 0::BIGINT AS volatility
FROM stage_distribution

SELECT * FROM src_meta_distribution
WHERE release IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY release ORDER BY seq DESC) = 1

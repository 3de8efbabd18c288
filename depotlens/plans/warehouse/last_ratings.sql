SELECT * FROM src_ratings
QUALIFY row_number() OVER (PARTITION BY distribution ORDER BY seq DESC) = 1

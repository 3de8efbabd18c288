WITH matched AS (
    SELECT line_id, regexp_extract(
        line, '^(([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*"),(\d{0,18}|"\d{0,18}"))$',
        ['whole', 'a', 'b', 'c']) AS m
    FROM download_lines
    WHERE listing = 'ratings' AND line NOT IN ('', 'distribution,rating,review_count')
), unquoted AS (
    SELECT line_id, m.whole = '' AS malformed,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN [m.a, m.b, m.c]]
               AS fields
    FROM matched
)
SELECT line_id, fields[1] AS distribution, fields[2] AS rating,
       fields[3]::BIGINT AS review_count, malformed
FROM unquoted

SELECT released, count(*) AS row_count, make_timestamp(released * 1000000)::DATE AS uploaded
FROM src_uploads GROUP BY ALL

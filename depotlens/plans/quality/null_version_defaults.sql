SELECT version, count(*) AS row_count, coalesce(version, '0') AS new_version
FROM src_meta_dependency GROUP BY ALL

SELECT version, count(*) AS row_count,
       CASE WHEN left(version, 1) IN ('>', 'v', 'V')
            THEN regexp_replace(version, '[^0-9._]', '', 'g') ELSE version END AS new_version
FROM src_meta_dependency GROUP BY ALL

SELECT version, core, count(*) AS row_count, if(version = '', '0', version) AS new_version,
       if(version = '', 0, core) AS new_core
FROM src_meta_dependency GROUP BY ALL

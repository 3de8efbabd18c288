SELECT *,
       CASE WHEN release || module || phase IS NULL THEN 'null_key'
            WHEN count(*) OVER same_key > count(*) OVER same_row THEN 'conflict'
            WHEN row_number() OVER same_key > 1 THEN 'copy' END AS reason
FROM src_meta_dependency
WINDOW same_key AS (PARTITION BY release, module, phase),
       same_row AS (PARTITION BY release, module, phase, version, core)
QUALIFY reason IS NOT NULL

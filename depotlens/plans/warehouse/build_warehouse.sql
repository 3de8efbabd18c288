-- uses: warehouse_rows
WITH keys AS (
    SELECT table_name, count(*) AS copies, count_if(incomplete) AS incomplete
    FROM warehouse_rows GROUP BY table_name, key
), names AS (
    SELECT unnest(['author', 'distribution', 'module', 'requires', 'dependency', 'ticket'])
        AS table_name
), report AS (
    SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
           coalesce(sum(incomplete), 0)::BIGINT AS null_rows,
           count(*) FILTER (copies > 1) AS repeated_keys
    FROM names LEFT JOIN keys USING (table_name) GROUP BY table_name
)
SELECT *, sum(null_rows + repeated_keys) OVER () = 0 AS written FROM report

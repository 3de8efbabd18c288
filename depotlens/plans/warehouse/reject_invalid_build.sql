-- uses: build_warehouse, cleaned_tickets
WITH candidate AS (
    SELECT table_name, row_count AS candidate_rows, null_rows, repeated_keys
    FROM build_warehouse WHERE table_name <> 'ticket'
    UNION ALL
    SELECT 'ticket', count(*), count(*) - count(subject || created || updated), 0
    FROM cleaned_tickets WHERE status IS NOT NULL
), judged AS (
    SELECT *, sum(null_rows + repeated_keys) OVER () = 0 AS accepted FROM candidate
)
SELECT judged.*, if(accepted, candidate_rows, row_count) AS stored_rows
FROM judged JOIN build_warehouse USING (table_name)

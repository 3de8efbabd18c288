-- uses: table_counts, build_distribution
SELECT *, if(table_name = 'distribution', (SELECT count(rating) FROM build_distribution), NULL)
    AS rated_rows
FROM table_counts

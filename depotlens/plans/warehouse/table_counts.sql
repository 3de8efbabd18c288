-- uses: build_warehouse
SELECT table_name, row_count FROM build_warehouse

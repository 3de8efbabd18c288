-- uses: graph_edges
SELECT dst AS src, src AS dst FROM graph_edges

-- with: edge_table
SELECT * FROM edge_table

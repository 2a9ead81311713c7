-- with: node_table
SELECT * FROM node_table

SELECT * FROM graph_nodes LIMIT 0

SELECT "nodeId", "nodeLabel", CAST(i - 1 AS INTEGER) AS position, properties[i].name AS name, properties[i].value AS value
FROM graph_nodes, range(1, len(properties) + 1) r(i)

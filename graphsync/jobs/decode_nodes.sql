-- with: checked_node_rows
SELECT nodelabel AS "nodeLabel", nodename AS "nodeName", props AS properties, "timestamp"
FROM checked_node_rows WHERE reason IS NULL

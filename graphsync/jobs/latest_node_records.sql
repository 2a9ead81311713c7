-- with: latest_nodes
SELECT "nodeLabel", "nodeName", properties, "timestamp", versions, versions - 1 AS superseded FROM latest_nodes

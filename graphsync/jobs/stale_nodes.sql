SELECT "nodeId", "nodeLabel", "nodeName", "timestamp", CAST(floor((1790812800000 - "timestamp") / 86400000) AS BIGINT) AS age_days
FROM graph_nodes g
WHERE "timestamp" < 1790812800000
  AND NOT EXISTS (SELECT 1 FROM node_deliveries d WHERE d.nodelabel = g."nodeLabel" AND d.nodename = g."nodeName")

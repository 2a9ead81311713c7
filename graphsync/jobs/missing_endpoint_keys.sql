SELECT "nodeLabel", "nodeName", sum(s) AS as_source, sum(t) AS as_target FROM (
  SELECT nodelabelfrom AS "nodeLabel", nodenamefrom AS "nodeName", 1 AS s, 0 AS t FROM edge_deliveries
  UNION ALL SELECT nodelabelto, nodenameto, 0, 1 FROM edge_deliveries
) e
WHERE "nodeLabel" IS NOT NULL AND "nodeName" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM node_deliveries d WHERE d.nodelabel = e."nodeLabel" AND d.nodename = e."nodeName")
  AND NOT EXISTS (SELECT 1 FROM graph_nodes g WHERE g."nodeLabel" = e."nodeLabel" AND g."nodeName" = e."nodeName")
GROUP BY ALL

-- with: node_classes
-- The node table after the load; created ids are 'n-' and the SHA-256 of the
-- length-prefixed key.
SELECT g."nodeId", g."nodeLabel", g."nodeName",
       CASE WHEN c.action = 'update' THEN c.properties ELSE g.properties END AS properties,
       CASE WHEN c.action = 'update' THEN c."timestamp" ELSE g."timestamp" END AS "timestamp"
FROM graph_nodes g LEFT JOIN node_classes c ON c."nodeLabel" = g."nodeLabel" AND c."nodeName" = g."nodeName"
UNION ALL
SELECT 'n-' || sha256(length("nodeLabel") || ':' || "nodeLabel" || length("nodeName") || ':' || "nodeName"),
       "nodeLabel", "nodeName", properties, "timestamp"
FROM node_classes WHERE action = 'create'

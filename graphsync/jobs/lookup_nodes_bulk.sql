SELECT k.nodelabel AS "nodeLabel", k.nodename AS "nodeName", g."nodeId" IS NOT NULL AS found, g."nodeId", g.properties,
       g."timestamp"
FROM (SELECT DISTINCT nodelabel, nodename FROM node_deliveries WHERE nodelabel IS NOT NULL AND nodename IS NOT NULL) k
LEFT JOIN graph_nodes g ON g."nodeLabel" = k.nodelabel AND g."nodeName" = k.nodename

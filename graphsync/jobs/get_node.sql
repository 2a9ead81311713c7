SELECT CASE WHEN g."nodeId" IS NULL THEN 'FAILURE' ELSE 'SUCCESS' END AS status,
       CASE WHEN g."nodeId" IS NULL THEN 'not_found' END AS "statusMessage",
       g."nodeId", p.l AS "nodeLabel", p.n AS "nodeName", g.properties, g."timestamp"
FROM (SELECT 'merchant' AS l, 'mrc-hub-00001' AS n) p
LEFT JOIN graph_nodes g ON g."nodeLabel" = p.l AND g."nodeName" = p.n

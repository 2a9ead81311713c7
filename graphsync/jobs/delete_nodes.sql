SELECT k."nodeLabel", k."nodeName", CASE WHEN g."nodeId" IS NULL THEN 'FAILURE' ELSE 'SUCCESS' END AS status,
       CASE WHEN g."nodeId" IS NULL THEN 'not_found' END AS "statusMessage", g."nodeId",
       CASE WHEN g."nodeId" IS NULL THEN 0
            ELSE (SELECT count(*) FROM graph_edges e WHERE e."nodeIdFrom" = g."nodeId" OR e."nodeIdTo" = g."nodeId") END
         AS edges_removed
FROM (SELECT DISTINCT "nodeLabel", "nodeName" FROM delete_requests
      WHERE entity = 'node' AND "nodeLabel" IS NOT NULL AND "nodeName" IS NOT NULL) k
LEFT JOIN graph_nodes g ON g."nodeLabel" = k."nodeLabel" AND g."nodeName" = k."nodeName"

SELECT 'SUCCESS' AS status, CAST(NULL AS VARCHAR) AS "statusMessage", "edgeId", "nodeLabelFrom", "nodeNameFrom",
       "nodeLabelTo", "nodeNameTo", "edgeLabelTo", properties, "timestamp", "nodeIdFrom", "nodeIdTo"
FROM graph_edges ORDER BY "edgeId" LIMIT 1

SELECT k."nodeLabelFrom", k."nodeNameFrom", k."nodeLabelTo", k."nodeNameTo", k."edgeLabelTo",
       CASE WHEN g."edgeId" IS NULL THEN 'FAILURE' ELSE 'SUCCESS' END AS status,
       CASE WHEN g."edgeId" IS NULL THEN 'not_found' END AS "statusMessage", g."edgeId"
FROM (SELECT DISTINCT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo" FROM delete_requests
      WHERE entity = 'edge' AND "nodeLabelFrom" IS NOT NULL AND "nodeNameFrom" IS NOT NULL AND "nodeLabelTo" IS NOT NULL
        AND "nodeNameTo" IS NOT NULL AND "edgeLabelTo" IS NOT NULL) k
LEFT JOIN graph_edges g ON g."nodeLabelFrom" = k."nodeLabelFrom" AND g."nodeNameFrom" = k."nodeNameFrom"
 AND g."nodeLabelTo" = k."nodeLabelTo" AND g."nodeNameTo" = k."nodeNameTo" AND g."edgeLabelTo" = k."edgeLabelTo"

-- with: keyed_outbox, keyed_acks, matched_outbox
-- Records sent once and never acknowledged with SUCCESS; a store that accepts all of them delivers each.
SELECT delivery_id, task,
       CASE WHEN task LIKE '%Nodes' THEN k1 END AS "nodeLabel", CASE WHEN task LIKE '%Nodes' THEN k2 END AS "nodeName",
       CASE WHEN task LIKE '%Edges' THEN k1 END AS "nodeLabelFrom", CASE WHEN task LIKE '%Edges' THEN k2 END AS "nodeNameFrom",
       CASE WHEN task LIKE '%Edges' THEN k3 END AS "nodeLabelTo", CASE WHEN task LIKE '%Edges' THEN k4 END AS "nodeNameTo",
       CASE WHEN task LIKE '%Edges' THEN k5 END AS "edgeLabelTo", "timestamp", 'delivered' AS state
FROM matched_outbox
WHERE k1 IS NOT NULL AND k2 IS NOT NULL AND k3 IS NOT NULL AND k4 IS NOT NULL AND k5 IS NOT NULL
GROUP BY delivery_id, task, k1, k2, k3, k4, k5, "timestamp"
HAVING max(ok_acks) = 0 AND max(attempt) < 2

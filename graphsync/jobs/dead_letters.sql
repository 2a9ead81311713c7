-- with: matched_outbox
SELECT delivery_id, task,
       CASE WHEN task LIKE '%Nodes' THEN k1 END AS "nodeLabel", CASE WHEN task LIKE '%Nodes' THEN k2 END AS "nodeName",
       CASE WHEN task LIKE '%Edges' THEN k1 END AS "nodeLabelFrom", CASE WHEN task LIKE '%Edges' THEN k2 END AS "nodeNameFrom",
       CASE WHEN task LIKE '%Edges' THEN k3 END AS "nodeLabelTo", CASE WHEN task LIKE '%Edges' THEN k4 END AS "nodeNameTo",
       CASE WHEN task LIKE '%Edges' THEN k5 END AS "edgeLabelTo", "timestamp", CAST(max(attempt) AS INTEGER) AS attempts,
       CASE WHEN max(attempt) >= 2 THEN 'dead' ELSE 'pending' END AS state,
       CASE WHEN arg_max(failed_acks, attempt) > 0 THEN 'failed' ELSE 'unacknowledged' END AS last_reason
FROM matched_outbox GROUP BY delivery_id, task, k1, k2, k3, k4, k5, "timestamp"
HAVING max(ok_acks) = 0

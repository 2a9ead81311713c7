-- with: matched_outbox
WITH confirmed AS (
  SELECT m.*, o.properties FROM matched_outbox m JOIN (SELECT request_id, properties FROM write_outbox) o USING (request_id)
  WHERE ok_acks > 0 AND k1 IS NOT NULL AND k2 IS NOT NULL AND k3 IS NOT NULL AND k4 IS NOT NULL AND k5 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY task LIKE '%Nodes', k1, k2, k3, k4, k5 ORDER BY m."timestamp" DESC, request_id DESC) = 1
),
stored AS (
  SELECT true AS node, "nodeLabel" AS k1, "nodeName" AS k2, '' AS k3, '' AS k4, '' AS k5, properties AS p, "timestamp" AS t FROM graph_nodes
  UNION ALL SELECT false, "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", properties, "timestamp" FROM graph_edges
),
compared AS (
  SELECT c.*, c.task LIKE '%Nodes' AS is_node, s.node IS NULL AS missing, s.t,
         list_sort(list_filter(coalesce(s.p, []), lambda e: coalesce(e.name NOT IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp'), true))) AS stored_c,
         list_sort(list_filter(c.properties, lambda e: coalesce(e.name NOT IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp'), true))) AS sent_c
  FROM confirmed c LEFT JOIN stored s ON s.node = (c.task LIKE '%Nodes') AND s.k1 = c.k1 AND s.k2 = c.k2 AND s.k3 = c.k3 AND s.k4 = c.k4 AND s.k5 = c.k5
)
SELECT CASE WHEN is_node THEN 'node' ELSE 'edge' END AS entity,
       CASE WHEN is_node THEN k1 END AS "nodeLabel", CASE WHEN is_node THEN k2 END AS "nodeName",
       CASE WHEN NOT is_node THEN k1 END AS "nodeLabelFrom", CASE WHEN NOT is_node THEN k2 END AS "nodeNameFrom",
       CASE WHEN NOT is_node THEN k3 END AS "nodeLabelTo", CASE WHEN NOT is_node THEN k4 END AS "nodeNameTo",
       CASE WHEN NOT is_node THEN k5 END AS "edgeLabelTo",
       CASE WHEN missing THEN 'missing' ELSE 'different' END AS finding, properties, "timestamp"
FROM compared
WHERE missing OR (stored_c IS DISTINCT FROM sent_c AND (t IS NULL OR t <= "timestamp"))

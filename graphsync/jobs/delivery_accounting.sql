-- with: checked_node_rows, latest_nodes, node_classes, node_table, delivered_node_keys, checked_edge_rows, latest_edges, edge_classes, edge_outcomes
WITH nv AS (
  SELECT delivery_id, row_number() OVER (PARTITION BY nodelabel, nodename
           ORDER BY "timestamp" DESC, properties_text DESC, delivery_id DESC) AS rn, nodelabel, nodename
  FROM checked_node_rows WHERE reason IS NULL),
ev AS (
  SELECT delivery_id, row_number() OVER (PARTITION BY nodelabelfrom, nodenamefrom, nodelabelto, nodenameto, edgelabelto
           ORDER BY "timestamp" DESC, properties_text DESC, delivery_id DESC) AS rn,
         nodelabelfrom, nodenamefrom, nodelabelto, nodenameto, edgelabelto
  FROM checked_edge_rows WHERE endpoint_reason IS NULL AND reason IS NULL),
rows AS (
  SELECT delivery_id, 'node' AS entity, reason AS outcome FROM checked_node_rows WHERE reason IS NOT NULL
  UNION ALL SELECT nv.delivery_id, 'node', CASE WHEN rn = 1 THEN c.action ELSE 'superseded' END
  FROM nv JOIN node_classes c ON c."nodeLabel" = nv.nodelabel AND c."nodeName" = nv.nodename
  UNION ALL SELECT delivery_id, 'edge', CASE WHEN endpoint_reason IS NOT NULL THEN 'dangling' ELSE reason END
  FROM checked_edge_rows WHERE endpoint_reason IS NOT NULL OR reason IS NOT NULL
  UNION ALL SELECT ev.delivery_id, 'edge', CASE WHEN rn = 1 THEN o.outcome ELSE 'superseded' END
  FROM ev JOIN edge_outcomes o ON o."nodeLabelFrom" = ev.nodelabelfrom AND o."nodeNameFrom" = ev.nodenamefrom
   AND o."nodeLabelTo" = ev.nodelabelto AND o."nodeNameTo" = ev.nodenameto AND o."edgeLabelTo" = ev.edgelabelto)
SELECT delivery_id, entity, outcome, count(*) AS n FROM rows GROUP BY ALL

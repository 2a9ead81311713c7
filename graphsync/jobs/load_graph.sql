-- with: checked_node_rows, latest_nodes, node_classes, node_table, delivered_node_keys, checked_edge_rows, latest_edges, edge_classes, edge_outcomes
SELECT entity, outcome, n FROM (
  SELECT 'node' AS entity, reason AS outcome, count(*) AS n FROM checked_node_rows WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'node', 'superseded', sum(versions - 1) FROM latest_nodes
  UNION ALL SELECT 'node', action, count(*) FROM node_classes GROUP BY action
  UNION ALL SELECT 'edge', 'dangling', count(*) FROM checked_edge_rows WHERE endpoint_reason IS NOT NULL
  UNION ALL SELECT 'edge', reason, count(*) FROM checked_edge_rows WHERE endpoint_reason IS NULL AND reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'edge', 'superseded', sum(versions - 1) FROM latest_edges
  UNION ALL SELECT 'edge', outcome, count(*) FROM edge_outcomes GROUP BY outcome
) WHERE n > 0

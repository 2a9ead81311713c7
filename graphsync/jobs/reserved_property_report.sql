-- with: checked_node_rows, delivered_node_keys, checked_edge_rows
WITH src AS (
  SELECT 'stored_node' AS source, "nodeLabel" AS label, row_number() OVER () AS rid, properties FROM graph_nodes
  UNION ALL SELECT 'stored_edge', "edgeLabelTo", row_number() OVER (), properties FROM graph_edges
  UNION ALL SELECT 'delivered_node', nodelabel, row_number() OVER (), props FROM checked_node_rows WHERE reason IS NULL
  UNION ALL SELECT 'delivered_edge', edgelabelto, row_number() OVER (), props FROM checked_edge_rows WHERE reason IS NULL
), e AS (SELECT source, label, rid, unnest(properties).name AS name FROM src)
SELECT source, label, name, count(DISTINCT rid) AS rows, count(*) AS entries
FROM e WHERE name IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp')
GROUP BY ALL

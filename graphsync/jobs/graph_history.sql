-- with: checked_node_rows, delivered_node_keys, checked_edge_rows
WITH node_drops AS (
  SELECT nodelabel AS l, nodename AS n, delivery_id AS d, arg_max(props, ("timestamp", properties_text)) AS p, max("timestamp") AS t
  FROM checked_node_rows WHERE reason IS NULL GROUP BY ALL
  UNION ALL SELECT "nodeLabel", "nodeName", NULL, properties, "timestamp" FROM graph_nodes
),
ready AS (SELECT l, n, min(coalesce(d, 0)) AS d FROM node_drops GROUP BY ALL),
edge_drops AS (
  SELECT nodelabelfrom AS lf, nodenamefrom AS nf, nodelabelto AS lt, nodenameto AS nt, edgelabelto AS e,
         greatest(delivery_id, a.d, b.d) AS d, arg_max(props, ("timestamp", properties_text)) AS p, max("timestamp") AS t
  FROM checked_edge_rows JOIN ready a ON a.l = nodelabelfrom AND a.n = nodenamefrom JOIN ready b ON b.l = nodelabelto AND b.n = nodenameto
  WHERE reason IS NULL GROUP BY ALL
  UNION ALL SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", NULL, properties, "timestamp" FROM graph_edges
),
steps AS (
  SELECT 'node' AS entity, l, n, NULL AS lf, NULL AS nf, NULL AS lt, NULL AS nt, NULL AS e, d, p, t FROM node_drops
  UNION ALL SELECT 'edge', NULL, NULL, lf, nf, lt, nt, e, d, p, t FROM edge_drops
),
compared AS (
  SELECT *, list_sort(list_filter(p, lambda x: coalesce(x.name NOT IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp'), true))) AS c
  FROM steps
),
changes AS (
  SELECT * FROM compared
  WINDOW key AS (PARTITION BY entity, l, n, lf, nf, lt, nt, e ORDER BY d NULLS FIRST)
  QUALIFY row_number() OVER key = 1 OR c IS DISTINCT FROM lag(c) OVER key
)
SELECT entity, l AS "nodeLabel", n AS "nodeName", lf AS "nodeLabelFrom", nf AS "nodeNameFrom", lt AS "nodeLabelTo", nt AS "nodeNameTo",
       e AS "edgeLabelTo", d AS valid_from, lead(d) OVER (PARTITION BY entity, l, n, lf, nf, lt, nt, e ORDER BY d NULLS FIRST) AS valid_to,
       p AS properties, t AS "timestamp"
FROM changes

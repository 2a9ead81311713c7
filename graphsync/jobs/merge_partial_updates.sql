-- with: checked_node_rows
WITH updates AS (
  SELECT nodelabel AS l, nodename AS n, props AS p, "timestamp" AS t, 1 AS delivered, properties_text AS x FROM checked_node_rows WHERE reason IS NULL
  UNION ALL SELECT "nodeLabel", "nodeName", properties, "timestamp", 0, '' FROM graph_nodes
),
entries AS (SELECT l, n, t, delivered, x, unnest(p) AS e, generate_subscripts(p, 1) AS i FROM updates),
winners AS (
  SELECT * FROM entries
  WHERE e.name NOT IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp')
  QUALIFY row_number() OVER (PARTITION BY l, n, e.name ORDER BY t DESC NULLS LAST, delivered DESC, x DESC, i DESC) = 1
)
SELECT l AS "nodeLabel", n AS "nodeName", e.name AS name, e.value AS value, t AS "timestamp" FROM winners WHERE e.value IS NOT NULL

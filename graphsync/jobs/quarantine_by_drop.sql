-- with: checked_node_rows, checked_edge_rows
SELECT delivery_id, 'node' AS entity, reason, count(*) AS n
FROM checked_node_rows WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT delivery_id, 'edge', coalesce(endpoint_reason, reason) AS reason, count(*)
FROM checked_edge_rows WHERE endpoint_reason IS NOT NULL OR reason IS NOT NULL GROUP BY ALL

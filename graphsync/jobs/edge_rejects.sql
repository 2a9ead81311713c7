-- with: delivered_node_keys, checked_edge_rows
SELECT nodelabelfrom, nodenamefrom, nodelabelto, nodenameto, edgelabelto, properties_text AS properties, "timestamp",
       delivery_id, reason
FROM checked_edge_rows WHERE reason IS NOT NULL

-- with: delivered_node_keys, checked_edge_rows
SELECT nodelabelfrom AS "nodeLabelFrom", nodenamefrom AS "nodeNameFrom", nodelabelto AS "nodeLabelTo",
       nodenameto AS "nodeNameTo", edgelabelto AS "edgeLabelTo", props AS properties, "timestamp"
FROM checked_edge_rows WHERE reason IS NULL

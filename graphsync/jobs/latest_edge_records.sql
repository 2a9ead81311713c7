-- with: latest_edges
SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", properties, "timestamp",
       versions, versions - 1 AS superseded
FROM latest_edges

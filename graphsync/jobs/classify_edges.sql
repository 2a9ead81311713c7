-- with: edge_classes
SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", action, stored_id AS "edgeId"
FROM edge_classes

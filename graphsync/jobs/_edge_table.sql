-- with: edge_outcomes
-- The edge table after the load; created ids are 'e-' and the SHA-256 of the
-- length-prefixed key.
SELECT g."edgeId", g."nodeLabelFrom", g."nodeNameFrom", g."nodeLabelTo", g."nodeNameTo", g."edgeLabelTo",
       CASE WHEN o.action = 'update' THEN o.properties ELSE g.properties END AS properties,
       CASE WHEN o.action = 'update' THEN o."timestamp" ELSE g."timestamp" END AS "timestamp",
       g."nodeIdFrom", g."nodeIdTo"
FROM graph_edges g LEFT JOIN edge_outcomes o
  ON o."nodeLabelFrom" = g."nodeLabelFrom" AND o."nodeNameFrom" = g."nodeNameFrom" AND o."nodeLabelTo" = g."nodeLabelTo"
 AND o."nodeNameTo" = g."nodeNameTo" AND o."edgeLabelTo" = g."edgeLabelTo"
UNION ALL
SELECT 'e-' || sha256(length("nodeLabelFrom") || ':' || "nodeLabelFrom" || length("nodeNameFrom") || ':' || "nodeNameFrom"
                      || length("nodeLabelTo") || ':' || "nodeLabelTo" || length("nodeNameTo") || ':' || "nodeNameTo"
                      || length("edgeLabelTo") || ':' || "edgeLabelTo"),
       "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", properties, "timestamp", new_from, new_to
FROM edge_outcomes WHERE outcome = 'create'

-- with: edge_outcomes
SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", outcome AS action,
       CASE WHEN outcome = 'create'
            THEN 'e-' || sha256(length("nodeLabelFrom") || ':' || "nodeLabelFrom" || length("nodeNameFrom") || ':' || "nodeNameFrom"
                      || length("nodeLabelTo") || ':' || "nodeLabelTo" || length("nodeNameTo") || ':' || "nodeNameTo"
                      || length("edgeLabelTo") || ':' || "edgeLabelTo")
            ELSE stored_id END AS "edgeId",
       CASE WHEN outcome = 'create' THEN new_from ELSE stored_from END AS "nodeIdFrom",
       CASE WHEN outcome = 'create' THEN new_to ELSE stored_to END AS "nodeIdTo",
       stored_properties AS old_properties, properties AS new_properties, stored_ts AS old_ts, "timestamp" AS new_ts
FROM edge_outcomes WHERE outcome IN ('create', 'update')

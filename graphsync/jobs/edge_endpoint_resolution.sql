-- with: edge_outcomes
SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", new_from AS "nodeIdFrom",
       new_to AS "nodeIdTo", CASE WHEN outcome = 'create' THEN 'ok' ELSE 'missing_endpoint' END AS status
FROM edge_outcomes WHERE action = 'create'

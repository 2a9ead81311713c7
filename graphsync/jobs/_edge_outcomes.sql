-- with: edge_classes, node_table
-- Classified edges; creates resolve endpoint ids in the new node table.
SELECT c.*, s."nodeId" AS new_from, t."nodeId" AS new_to,
       CASE WHEN c.action <> 'create' THEN c.action
            WHEN s."nodeId" IS NOT NULL AND t."nodeId" IS NOT NULL THEN 'create'
            ELSE 'missing_endpoint' END AS outcome
FROM edge_classes c
LEFT JOIN node_table s ON c.action = 'create' AND s."nodeLabel" = c."nodeLabelFrom" AND s."nodeName" = c."nodeNameFrom"
LEFT JOIN node_table t ON c.action = 'create' AND t."nodeLabel" = c."nodeLabelTo" AND t."nodeName" = c."nodeNameTo"

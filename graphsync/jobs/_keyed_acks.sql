SELECT *, CASE WHEN task LIKE '%Nodes' THEN "nodeLabel" ELSE "nodeLabelFrom" END AS k1,
       CASE WHEN task LIKE '%Nodes' THEN "nodeName" ELSE "nodeNameFrom" END AS k2,
       CASE WHEN task LIKE '%Nodes' THEN '' ELSE "nodeLabelTo" END AS k3,
       CASE WHEN task LIKE '%Nodes' THEN '' ELSE "nodeNameTo" END AS k4,
       CASE WHEN task LIKE '%Nodes' THEN '' ELSE "edgeLabelTo" END AS k5
FROM write_acks

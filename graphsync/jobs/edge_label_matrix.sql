SELECT "nodeLabelFrom", "edgeLabelTo", "nodeLabelTo", count(*) AS edges,
       count(DISTINCT ("nodeLabelFrom", "nodeNameFrom")) AS sources, count(DISTINCT ("nodeLabelTo", "nodeNameTo")) AS targets,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM graph_edges i
         WHERE i."nodeLabelFrom" = o."nodeLabelFrom" AND i."edgeLabelTo" = o."edgeLabelTo" AND i."nodeLabelTo" = o."nodeLabelTo"
         GROUP BY i."nodeNameFrom")) AS max_out
FROM graph_edges o GROUP BY ALL

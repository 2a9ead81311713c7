SELECT k.nodelabelfrom AS "nodeLabelFrom", k.nodenamefrom AS "nodeNameFrom", k.nodelabelto AS "nodeLabelTo",
       k.nodenameto AS "nodeNameTo", k.edgelabelto AS "edgeLabelTo", g."edgeId" IS NOT NULL AS found, g."edgeId",
       g."nodeIdFrom", g."nodeIdTo", g.properties, g."timestamp"
FROM (SELECT DISTINCT nodelabelfrom, nodenamefrom, nodelabelto, nodenameto, edgelabelto FROM edge_deliveries
      WHERE nodelabelfrom IS NOT NULL AND nodenamefrom IS NOT NULL AND nodelabelto IS NOT NULL AND nodenameto IS NOT NULL
        AND edgelabelto IS NOT NULL) k
LEFT JOIN graph_edges g ON g."nodeLabelFrom" = k.nodelabelfrom AND g."nodeNameFrom" = k.nodenamefrom
 AND g."nodeLabelTo" = k.nodelabelto AND g."nodeNameTo" = k.nodenameto AND g."edgeLabelTo" = k.edgelabelto

SELECT n."nodeId", n."nodeLabel", n."nodeName",
       (SELECT count(*) FROM graph_edges e WHERE e."nodeIdFrom" = n."nodeId") AS out_degree,
       (SELECT count(*) FROM graph_edges e WHERE e."nodeIdTo" = n."nodeId") AS in_degree,
       (SELECT count(*) FROM graph_edges e WHERE e."nodeIdFrom" = n."nodeId")
         + (SELECT count(*) FROM graph_edges e WHERE e."nodeIdTo" = n."nodeId") AS degree,
       (SELECT count(DISTINCT e."edgeLabelTo") FROM graph_edges e
         WHERE e."nodeIdFrom" = n."nodeId" OR e."nodeIdTo" = n."nodeId") AS labels
FROM graph_nodes n

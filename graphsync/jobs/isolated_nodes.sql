SELECT "nodeId", "nodeLabel", "nodeName", "timestamp" FROM graph_nodes
WHERE "nodeId" NOT IN (SELECT "nodeIdFrom" FROM graph_edges) AND "nodeId" NOT IN (SELECT "nodeIdTo" FROM graph_edges)

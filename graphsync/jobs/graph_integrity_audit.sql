SELECT DISTINCT kind, entity_id FROM (
  SELECT 'edge_missing_source' AS kind, "edgeId" AS entity_id FROM graph_edges
   WHERE "nodeIdFrom" NOT IN (SELECT "nodeId" FROM graph_nodes) OR "nodeIdFrom" IS NULL
  UNION ALL SELECT 'edge_missing_target', "edgeId" FROM graph_edges
   WHERE "nodeIdTo" NOT IN (SELECT "nodeId" FROM graph_nodes) OR "nodeIdTo" IS NULL
  UNION ALL SELECT 'edge_key_mismatch', e."edgeId" FROM graph_edges e JOIN graph_nodes n ON n."nodeId" = e."nodeIdFrom"
   WHERE e."nodeLabelFrom" IS DISTINCT FROM n."nodeLabel" OR e."nodeNameFrom" IS DISTINCT FROM n."nodeName"
  UNION ALL SELECT 'edge_key_mismatch', e."edgeId" FROM graph_edges e JOIN graph_nodes n ON n."nodeId" = e."nodeIdTo"
   WHERE e."nodeLabelTo" IS DISTINCT FROM n."nodeLabel" OR e."nodeNameTo" IS DISTINCT FROM n."nodeName"
  UNION ALL SELECT 'duplicate_edge_key', "edgeId" FROM (
    SELECT "edgeId", count(*) OVER (PARTITION BY "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo") c
    FROM graph_edges) WHERE c > 1
  UNION ALL SELECT 'duplicate_node_key', "nodeId" FROM (
    SELECT "nodeId", count(*) OVER (PARTITION BY "nodeLabel", "nodeName") c FROM graph_nodes) WHERE c > 1
)

WITH keys AS (
  SELECT DISTINCT "nodeLabel" AS l, "nodeName" AS n FROM delete_requests
  WHERE entity = 'node' AND "nodeLabel" IS NOT NULL AND "nodeName" IS NOT NULL)
SELECT l AS "nodeLabel", n AS "nodeName",
       (SELECT count(*) FROM graph_nodes t WHERE t."nodeLabel" = l AND t."nodeName" = n) AS graph_nodes,
       (SELECT count(*) FROM graph_edges t WHERE (t."nodeLabelFrom" = l AND t."nodeNameFrom" = n)
          OR (t."nodeLabelTo" = l AND t."nodeNameTo" = n)) AS graph_edges,
       (SELECT count(*) FROM node_deliveries t WHERE t.nodelabel = l AND t.nodename = n) AS node_deliveries,
       (SELECT count(*) FROM edge_deliveries t WHERE (t.nodelabelfrom = l AND t.nodenamefrom = n)
          OR (t.nodelabelto = l AND t.nodenameto = n)) AS edge_deliveries,
       (SELECT count(*) FROM write_outbox t WHERE (t."nodeLabel" = l AND t."nodeName" = n)
          OR (t."nodeLabelFrom" = l AND t."nodeNameFrom" = n) OR (t."nodeLabelTo" = l AND t."nodeNameTo" = n)) AS write_outbox,
       (SELECT count(*) FROM write_acks t WHERE (t."nodeLabel" = l AND t."nodeName" = n)
          OR (t."nodeLabelFrom" = l AND t."nodeNameFrom" = n) OR (t."nodeLabelTo" = l AND t."nodeNameTo" = n)) AS write_acks
FROM keys

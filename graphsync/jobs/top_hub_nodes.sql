WITH d AS (
  SELECT n."nodeId", n."nodeLabel", n."nodeName",
         (SELECT count(*) FROM graph_edges e WHERE e."nodeIdFrom" = n."nodeId")
           + (SELECT count(*) FROM graph_edges e WHERE e."nodeIdTo" = n."nodeId") AS degree
  FROM graph_nodes n),
m AS (SELECT count(*) AS m FROM graph_edges e
      WHERE e."nodeIdFrom" IN (SELECT "nodeId" FROM graph_nodes) AND e."nodeIdTo" IN (SELECT "nodeId" FROM graph_nodes))
SELECT CAST(row_number() OVER (ORDER BY degree DESC, "nodeId") AS INTEGER) AS rank, "nodeId", "nodeLabel", "nodeName",
       degree, degree / (2.0 * m) AS share
FROM d, m ORDER BY degree DESC, "nodeId" LIMIT 100

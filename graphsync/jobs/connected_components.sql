WITH RECURSIVE v AS (SELECT DISTINCT "nodeId" AS id FROM graph_nodes),
e AS (SELECT "nodeIdFrom" AS a, "nodeIdTo" AS b FROM graph_edges
      WHERE "nodeIdFrom" IN (SELECT id FROM v) AND "nodeIdTo" IN (SELECT id FROM v)),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(id, reach) AS (SELECT id, id FROM v UNION SELECT r.id, u.b FROM r JOIN u ON u.a = r.reach),
c AS (SELECT id, min(reach) AS component FROM r GROUP BY id)
SELECT id AS "nodeId", component, count(*) OVER (PARTITION BY component) AS size FROM c

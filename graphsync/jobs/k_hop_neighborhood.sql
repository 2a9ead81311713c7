WITH s AS (SELECT "nodeId" FROM graph_nodes WHERE "nodeLabel" = 'person' ORDER BY "nodeId" LIMIT 1),
adj AS (SELECT "nodeIdFrom" AS x, "nodeIdTo" AS y FROM graph_edges UNION ALL SELECT "nodeIdTo", "nodeIdFrom" FROM graph_edges),
h1 AS (SELECT DISTINCT y AS id FROM adj WHERE x IN (SELECT "nodeId" FROM s)),
h2 AS (SELECT DISTINCT y AS id FROM adj WHERE x IN (SELECT id FROM h1)),
d AS (SELECT "nodeId" AS id, 0 AS hops FROM s UNION ALL SELECT id, 1 FROM h1 UNION ALL SELECT id, 2 FROM h2)
SELECT n."nodeId", n."nodeLabel", n."nodeName", CAST(min(d.hops) AS INTEGER) AS hops
FROM d JOIN graph_nodes n ON n."nodeId" = d.id GROUP BY ALL

-- with: checked_node_rows
WITH d AS (SELECT row_number() OVER () AS rid, nodelabel, ingested_at, props FROM checked_node_rows WHERE reason IS NULL),
e AS (SELECT rid, nodelabel, ingested_at, unnest(props).name AS name FROM d),
known AS (SELECT DISTINCT "nodeLabel", unnest(properties).name AS name FROM graph_nodes)
SELECT nodelabel AS "nodeLabel", name, count(DISTINCT rid) AS rows, min(ingested_at) AS first_seen
FROM e WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k."nodeLabel" = e.nodelabel AND k.name = e.name)
GROUP BY ALL

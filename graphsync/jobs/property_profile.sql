WITH e AS (SELECT "nodeId", "nodeLabel", unnest(properties, recursive := true) FROM graph_nodes),
totals AS (SELECT "nodeLabel", count(*) AS n FROM graph_nodes GROUP BY ALL),
p AS (SELECT "nodeLabel", name, count(DISTINCT "nodeId") AS nodes, count(*) AS entries, count(DISTINCT value) AS distinct_values,
             count(*) FILTER (WHERE value IS NULL) AS null_values
      FROM e GROUP BY ALL)
SELECT p.*, p.nodes / t.n AS coverage FROM p JOIN totals t ON t."nodeLabel" IS NOT DISTINCT FROM p."nodeLabel"

SELECT label,
       (SELECT count(*) FROM node_deliveries WHERE nodelabel = l.label) AS delivered_rows,
       (SELECT count(DISTINCT nodename) FROM node_deliveries WHERE nodelabel = l.label) AS delivered_names,
       (SELECT count(*) FROM graph_nodes WHERE "nodeLabel" = l.label) AS stored_nodes,
       (SELECT count(*) FROM edge_deliveries WHERE nodelabelfrom = l.label) AS edge_rows_from,
       (SELECT count(*) FROM edge_deliveries WHERE nodelabelto = l.label) AS edge_rows_to
FROM (SELECT nodelabel AS label FROM node_deliveries UNION SELECT "nodeLabel" FROM graph_nodes
      UNION SELECT nodelabelfrom FROM edge_deliveries UNION SELECT nodelabelto FROM edge_deliveries) l
WHERE label IS NOT NULL

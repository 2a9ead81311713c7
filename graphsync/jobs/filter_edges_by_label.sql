SELECT nodelabelfrom, nodenamefrom, nodelabelto, nodenameto, edgelabelto, properties, "timestamp"
FROM edge_deliveries
WHERE nodelabelfrom IN (SELECT nodelabel FROM node_deliveries WHERE nodelabel IS NOT NULL)
  AND nodelabelto IN (SELECT nodelabel FROM node_deliveries WHERE nodelabel IS NOT NULL)

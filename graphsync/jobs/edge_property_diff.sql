-- with: edge_classes
WITH u AS (SELECT * FROM edge_classes WHERE action = 'update'),
e AS (
  SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", x.name AS name, x.value AS value, true AS is_old
  FROM (SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", unnest(stored_properties) AS x FROM u)
  UNION ALL
  SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", x.name, x.value, false
  FROM (SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", unnest(properties) AS x FROM u)
),
k AS (SELECT * FROM e WHERE coalesce(name NOT IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp'), true)),
g AS (
  SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", name,
         list_transform(list_sort(coalesce(list({'v0': value IS NOT NULL, 'value': value}) FILTER (WHERE is_old), [])), lambda s: s.value) AS old_values,
         list_transform(list_sort(coalesce(list({'v0': value IS NOT NULL, 'value': value}) FILTER (WHERE NOT is_old), [])), lambda s: s.value) AS new_values
  FROM k GROUP BY ALL
)
SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", name, old_values, new_values,
       CASE WHEN len(old_values) = 0 THEN 'added' WHEN len(new_values) = 0 THEN 'removed' ELSE 'changed' END AS change
FROM g WHERE old_values IS DISTINCT FROM new_values

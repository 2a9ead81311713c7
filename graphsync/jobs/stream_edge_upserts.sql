-- with: edge_table
SELECT "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo",
       list_transform(list_sort(list_transform(
           list_filter(properties, lambda e: coalesce(e.name NOT IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp'), true)),
           lambda e: {'n0': e.name IS NOT NULL, 'name': e.name, 'v0': e.value IS NOT NULL, 'value': e.value})),
         lambda e: {'name': e.name, 'value': e.value}) AS properties
FROM edge_table

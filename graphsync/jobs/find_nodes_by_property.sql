SELECT "nodeId", "nodeLabel", "nodeName",
       CAST(len(list_filter(properties, lambda e: e.name = 'city' AND e.value = nfc_normalize('Zürnbach'))) AS INTEGER) AS matches
FROM graph_nodes
WHERE len(list_filter(properties, lambda e: e.name = 'city' AND e.value = nfc_normalize('Zürnbach'))) > 0

-- with: latest_nodes
-- Latest node records classified against the stored nodes by canonical properties.
SELECT l.*, g."nodeId" AS stored_id, g.properties AS stored_properties, g."timestamp" AS stored_ts,
       CASE WHEN g."nodeId" IS NULL THEN 'create'
            WHEN list_sort(list_filter(l.properties, lambda e: e.name NOT IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp')))
                 IS DISTINCT FROM
                 list_sort(list_filter(g.properties, lambda e: coalesce(e.name NOT IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp'), true)))
            THEN 'update' ELSE 'skip' END AS action
FROM latest_nodes l LEFT JOIN graph_nodes g ON g."nodeLabel" = l."nodeLabel" AND g."nodeName" = l."nodeName"

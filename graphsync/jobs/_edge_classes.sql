-- with: latest_edges
SELECT l.*, g."edgeId" AS stored_id, g.properties AS stored_properties, g."timestamp" AS stored_ts,
       g."nodeIdFrom" AS stored_from, g."nodeIdTo" AS stored_to,
       CASE WHEN g."edgeId" IS NULL THEN 'create'
            WHEN list_sort(list_filter(l.properties, lambda e: e.name NOT IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp')))
                 IS DISTINCT FROM
                 list_sort(list_filter(g.properties, lambda e: coalesce(e.name NOT IN ('source','nodeId','edgeId','nodeFromId','nodeToId','edgeLabel','last_updated_timestamp'), true)))
            THEN 'update' ELSE 'skip' END AS action
FROM latest_edges l LEFT JOIN graph_edges g
  ON g."nodeLabelFrom" = l."nodeLabelFrom" AND g."nodeNameFrom" = l."nodeNameFrom" AND g."nodeLabelTo" = l."nodeLabelTo"
 AND g."nodeNameTo" = l."nodeNameTo" AND g."edgeLabelTo" = l."edgeLabelTo"

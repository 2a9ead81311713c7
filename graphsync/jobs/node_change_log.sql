-- with: node_classes
SELECT "nodeLabel", "nodeName", action, stored_id AS "nodeId", stored_properties AS old_properties,
       properties AS new_properties, stored_ts AS old_ts, "timestamp" AS new_ts
FROM node_classes WHERE action IN ('create', 'update')

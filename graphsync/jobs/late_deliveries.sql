-- with: node_classes
SELECT stored_id AS "nodeId", "nodeLabel", "nodeName", "timestamp" AS delivered_ts, stored_ts,
       stored_ts - "timestamp" AS behind_ms
FROM node_classes WHERE action = 'update' AND "timestamp" < stored_ts

-- with: node_classes
SELECT "nodeLabel", "nodeName", action, stored_id AS "nodeId" FROM node_classes

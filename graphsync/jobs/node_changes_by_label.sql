-- with: node_classes
SELECT "nodeLabel", count(*) FILTER (WHERE action = 'create') AS creates,
       count(*) FILTER (WHERE action = 'update') AS updates, count(*) FILTER (WHERE action = 'skip') AS skips
FROM node_classes GROUP BY "nodeLabel"

-- with: node_classes, edge_classes
SELECT 'node' AS "opType", count(*) FILTER (WHERE action <> 'create') AS "successCount",
       count(*) FILTER (WHERE action = 'create') AS "failureCount",
       count(*) FILTER (WHERE action = 'create') AS "createListCount",
       count(*) FILTER (WHERE action = 'update') AS "updateListCount",
       count(*) FILTER (WHERE action = 'skip') AS "skipListCount"
FROM node_classes
UNION ALL
SELECT 'edge', count(*) FILTER (WHERE action <> 'create'), count(*) FILTER (WHERE action = 'create'),
       count(*) FILTER (WHERE action = 'create'), count(*) FILTER (WHERE action = 'update'),
       count(*) FILTER (WHERE action = 'skip')
FROM edge_classes

-- with: edge_outcomes
SELECT "edgeLabelTo", count(*) FILTER (WHERE outcome = 'create') AS creates,
       count(*) FILTER (WHERE outcome = 'missing_endpoint') AS refused,
       count(*) FILTER (WHERE outcome = 'update') AS updates, count(*) FILTER (WHERE outcome = 'skip') AS skips
FROM edge_outcomes GROUP BY "edgeLabelTo"

SELECT nodelabel, nodename, count(*) AS rows,
       count(DISTINCT (properties, "timestamp", delivery_id, ingested_at)) AS distinct_rows,
       count(DISTINCT (properties, "timestamp")) AS versions,
       coalesce(bool_or(conflict), false) AS stamp_conflict
FROM (SELECT *, "timestamp" IS NOT NULL
             AND count(DISTINCT coalesce('t' || properties, 'n')) OVER (PARTITION BY nodelabel, nodename, "timestamp") > 1 AS conflict
      FROM node_deliveries WHERE nodelabel IS NOT NULL AND nodename IS NOT NULL)
GROUP BY nodelabel, nodename HAVING count(*) >= 2

SELECT nodelabelfrom, nodenamefrom, nodelabelto, nodenameto, edgelabelto, count(*) AS rows,
       count(DISTINCT (properties, "timestamp", delivery_id, ingested_at)) AS distinct_rows,
       count(DISTINCT (properties, "timestamp")) AS versions,
       coalesce(bool_or(conflict), false) AS stamp_conflict
FROM (SELECT *, "timestamp" IS NOT NULL
             AND count(DISTINCT coalesce('t' || properties, 'n'))
                 OVER (PARTITION BY nodelabelfrom, nodenamefrom, nodelabelto, nodenameto, edgelabelto, "timestamp") > 1 AS conflict
      FROM edge_deliveries
      WHERE nodelabelfrom IS NOT NULL AND nodenamefrom IS NOT NULL AND nodelabelto IS NOT NULL AND nodenameto IS NOT NULL
        AND edgelabelto IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 2

-- with: checked_node_rows, delivered_node_keys, checked_edge_rows
SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS window_start, entity, reason, count(*) AS n
FROM (SELECT ingested_at, 'node' AS entity, coalesce(reason, 'valid') AS reason FROM checked_node_rows
      UNION ALL SELECT ingested_at, 'edge', coalesce(reason, 'valid') FROM checked_edge_rows)
GROUP BY ALL

SELECT delivery_id, count(*) FILTER (WHERE entity = 'node') AS node_rows, count(*) FILTER (WHERE entity = 'edge') AS edge_rows,
       count(*) FILTER (WHERE epoch_ms(ingested_at) - epoch_ms(make_timestamp(
           CAST(delivery_id // 1000000 AS BIGINT), CAST(delivery_id // 10000 % 100 AS BIGINT),
           CAST(delivery_id // 100 % 100 AS BIGINT), CAST(delivery_id % 100 AS BIGINT), 0, 0)) > 86400000) AS late_rows,
       max(ingested_at) AS last_landed
FROM (SELECT delivery_id, ingested_at, 'node' AS entity FROM node_deliveries
      UNION ALL SELECT delivery_id, ingested_at, 'edge' FROM edge_deliveries)
GROUP BY delivery_id

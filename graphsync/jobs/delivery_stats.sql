WITH nd AS (
  SELECT delivery_id, 'node' AS entity, count(*) AS rows,
         count(DISTINCT (nodelabel, nodename)) FILTER (WHERE nodelabel IS NOT NULL AND nodename IS NOT NULL) AS keys,
         count(*) - count(DISTINCT (nodelabel, nodename, properties, "timestamp", delivery_id, ingested_at)) AS repeated_rows,
         min("timestamp") AS min_ts, max("timestamp") AS max_ts, min(ingested_at) AS first_landed,
         max(ingested_at) AS last_landed,
         count(*) FILTER (WHERE epoch_ms(ingested_at) - epoch_ms(make_timestamp(
           CAST(delivery_id // 1000000 AS BIGINT), CAST(delivery_id // 10000 % 100 AS BIGINT),
           CAST(delivery_id // 100 % 100 AS BIGINT), CAST(delivery_id % 100 AS BIGINT), 0, 0)) > 86400000) AS late_rows
  FROM node_deliveries GROUP BY delivery_id),
ed AS (
  SELECT delivery_id, 'edge' AS entity, count(*) AS rows,
         count(DISTINCT (nodelabelfrom, nodenamefrom, nodelabelto, nodenameto, edgelabelto))
           FILTER (WHERE nodelabelfrom IS NOT NULL AND nodenamefrom IS NOT NULL AND nodelabelto IS NOT NULL
                     AND nodenameto IS NOT NULL AND edgelabelto IS NOT NULL) AS keys,
         count(*) - count(DISTINCT (nodelabelfrom, nodenamefrom, nodelabelto, nodenameto, edgelabelto, properties,
                                    "timestamp", delivery_id, ingested_at)) AS repeated_rows,
         min("timestamp") AS min_ts, max("timestamp") AS max_ts, min(ingested_at) AS first_landed,
         max(ingested_at) AS last_landed,
         count(*) FILTER (WHERE epoch_ms(ingested_at) - epoch_ms(make_timestamp(
           CAST(delivery_id // 1000000 AS BIGINT), CAST(delivery_id // 10000 % 100 AS BIGINT),
           CAST(delivery_id // 100 % 100 AS BIGINT), CAST(delivery_id % 100 AS BIGINT), 0, 0)) > 86400000) AS late_rows
  FROM edge_deliveries GROUP BY delivery_id)
SELECT * FROM nd UNION ALL SELECT * FROM ed

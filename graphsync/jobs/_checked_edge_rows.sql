-- with: delivered_node_keys
-- Every delivered edge row with its fate: the endpoint reason first, then the reject
-- reason, else 'valid'; with decoded properties.
SELECT nodelabelfrom, nodenamefrom, nodelabelto, nodenameto, edgelabelto, properties AS properties_text, "timestamp",
       delivery_id, ingested_at,
       CASE WHEN nodelabelfrom IS NULL OR nodelabelto IS NULL
                 OR nodelabelto NOT IN (SELECT nodelabel FROM node_deliveries WHERE nodelabel IS NOT NULL)
                 OR nodelabelfrom NOT IN (SELECT nodelabel FROM node_deliveries WHERE nodelabel IS NOT NULL) THEN 'unknown_label'
            WHEN NOT EXISTS (SELECT 1 FROM delivered_node_keys k WHERE k.nodelabel = r.nodelabelfrom AND k.nodename = r.nodenamefrom) THEN 'missing_source'
            WHEN NOT EXISTS (SELECT 1 FROM delivered_node_keys k WHERE k.nodelabel = r.nodelabelto AND k.nodename = r.nodenameto) THEN 'missing_target'
       END AS endpoint_reason,
       CASE WHEN nodelabelfrom IS NULL OR nodenamefrom IS NULL OR nodelabelto IS NULL OR nodenameto IS NULL OR edgelabelto IS NULL THEN 'null_key'
            WHEN properties IS NULL THEN 'null_properties'
            WHEN NOT coalesce(ok, false) THEN 'bad_properties'
            WHEN "timestamp" IS NULL THEN 'bad_timestamp' END AS reason,
       props
FROM (
  SELECT *,
         j IS NOT NULL AND json_type(j) = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'),
                 lambda e: coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR', false))), true) AS ok,
         list_transform(json_extract(j, '$[*]'), lambda e: struct_pack(
             name := json_extract_string(e, '$.name'),
             value := CASE WHEN json_type(e, '$.value') IS NULL OR json_type(e, '$.value') = 'NULL' THEN NULL
                           WHEN json_type(e, '$.value') = 'VARCHAR' THEN json_extract_string(e, '$.value')
                           ELSE CAST(json_extract(e, '$.value') AS VARCHAR) END)) AS props
  FROM (SELECT *, try_cast(properties AS JSON) AS j FROM edge_deliveries)
) r

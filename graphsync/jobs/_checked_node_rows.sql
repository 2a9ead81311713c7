-- Every delivered node row with its first reject reason (null when loadable) and its
-- decoded properties: strict JSON array of objects with a string name.
SELECT nodelabel, nodename, properties AS properties_text, "timestamp", delivery_id, ingested_at,
       CASE WHEN nodelabel IS NULL OR nodename IS NULL THEN 'null_key'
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
  FROM (SELECT *, try_cast(properties AS JSON) AS j FROM node_deliveries)
)

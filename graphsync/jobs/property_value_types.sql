-- with: checked_node_rows
WITH r AS (SELECT row_number() OVER () AS rid, nodelabel, try_cast(properties_text AS JSON) AS j
           FROM checked_node_rows WHERE reason IS NULL),
e AS (SELECT rid, nodelabel, unnest(json_extract(j, '$[*]')) AS x FROM r),
t AS (SELECT rid, nodelabel, json_extract_string(x, '$.name') AS name,
             CASE json_type(x, '$.value') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                  WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' WHEN NULL THEN 'null' ELSE 'number' END AS vt,
             json_type(x, '$.value') AS raw_type
      FROM e)
SELECT nodelabel AS "nodeLabel", name, CASE WHEN raw_type IS NULL THEN 'null' ELSE vt END AS type, count(*) AS entries,
       count(DISTINCT rid) AS rows
FROM t GROUP BY ALL

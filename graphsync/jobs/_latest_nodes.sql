-- with: checked_node_rows
-- One winning record per node key: highest timestamp, then greatest raw text.
SELECT nodelabel AS "nodeLabel", nodename AS "nodeName",
       arg_max(props, ("timestamp", properties_text)) AS properties,
       max("timestamp") AS "timestamp",
       arg_max(properties_text, ("timestamp", properties_text)) AS properties_text,
       count(*) AS versions
FROM checked_node_rows WHERE reason IS NULL
GROUP BY nodelabel, nodename

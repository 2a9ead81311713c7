-- with: checked_edge_rows
SELECT nodelabelfrom AS "nodeLabelFrom", nodenamefrom AS "nodeNameFrom", nodelabelto AS "nodeLabelTo",
       nodenameto AS "nodeNameTo", edgelabelto AS "edgeLabelTo",
       arg_max(props, ("timestamp", properties_text)) AS properties,
       max("timestamp") AS "timestamp",
       arg_max(properties_text, ("timestamp", properties_text)) AS properties_text,
       count(*) AS versions
FROM checked_edge_rows WHERE endpoint_reason IS NULL AND reason IS NULL
GROUP BY ALL

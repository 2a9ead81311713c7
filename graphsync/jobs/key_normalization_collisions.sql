WITH k AS (
  SELECT "nodeLabel", "nodeName", bool_or(s) AS in_store, bool_or(d) AS in_delivery FROM (
    SELECT "nodeLabel", "nodeName", true AS s, false AS d FROM graph_nodes WHERE "nodeLabel" IS NOT NULL AND "nodeName" IS NOT NULL
    UNION ALL SELECT nodelabel, nodename, false, true FROM node_deliveries WHERE nodelabel IS NOT NULL AND nodename IS NOT NULL
  ) GROUP BY ALL
), n AS (
  SELECT lower(regexp_replace(nfc_normalize("nodeLabel"), '^\s+|\s+$', '', 'g')) AS norm_label,
         lower(regexp_replace(nfc_normalize("nodeName"), '^\s+|\s+$', '', 'g')) AS norm_name, * FROM k
)
SELECT norm_label, norm_name, "nodeLabel", "nodeName", in_store, in_delivery FROM n
WHERE (norm_label, norm_name) IN (SELECT (norm_label, norm_name) FROM n GROUP BY ALL HAVING count(*) > 1)

SELECT nodelabelto, nodenameto, CAST(count(*) AS DOUBLE) AS est_rows,
       count(*) / (SELECT count(*) FROM edge_deliveries) AS share
FROM edge_deliveries WHERE nodelabelto IS NOT NULL AND nodenameto IS NOT NULL
GROUP BY ALL HAVING count(*) >= 0.01 * (SELECT count(*) FROM edge_deliveries)

-- with: keyed_acks
WITH f AS (SELECT * FROM keyed_acks WHERE status = 'FAILURE'),
t AS (SELECT task, count(*) AS n FROM f GROUP BY ALL),
g AS (SELECT task, "statusMessage", count(*) AS acks, count(DISTINCT (delivery_id, k1, k2, k3, k4, k5, "timestamp")) AS records
      FROM f GROUP BY ALL)
SELECT g.*, g.acks / t.n AS share FROM g JOIN t USING (task)

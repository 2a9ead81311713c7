-- with: keyed_outbox, keyed_acks, matched_outbox
WITH acked AS (
  SELECT a.*, EXISTS (SELECT 1 FROM keyed_outbox o WHERE a.delivery_id = o.delivery_id AND a.task = o.task
            AND a.attempt = o.attempt AND a."timestamp" = o."timestamp" AND a.k1 = o.k1 AND a.k2 = o.k2 AND a.k3 = o.k3
            AND a.k4 = o.k4 AND a.k5 = o.k5) AS matched
  FROM keyed_acks a),
g AS (SELECT delivery_id, task, attempt FROM write_outbox UNION SELECT delivery_id, task, attempt FROM write_acks)
SELECT g.delivery_id, g.task, g.attempt,
       (SELECT count(*) FROM matched_outbox m WHERE m.delivery_id = g.delivery_id AND m.task = g.task AND m.attempt = g.attempt) AS sent,
       (SELECT count(*) FROM matched_outbox m WHERE m.delivery_id = g.delivery_id AND m.task = g.task AND m.attempt = g.attempt AND ok_acks > 0) AS ok,
       (SELECT count(*) FROM matched_outbox m WHERE m.delivery_id = g.delivery_id AND m.task = g.task AND m.attempt = g.attempt AND ok_acks = 0 AND failed_acks > 0) AS failed,
       (SELECT count(*) FROM matched_outbox m WHERE m.delivery_id = g.delivery_id AND m.task = g.task AND m.attempt = g.attempt AND acks = 0) AS unacked,
       (SELECT coalesce(sum(acks - 1), 0) FROM matched_outbox m WHERE m.delivery_id = g.delivery_id AND m.task = g.task AND m.attempt = g.attempt AND acks > 0) AS repeated,
       (SELECT count(*) FROM acked a WHERE a.delivery_id = g.delivery_id AND a.task = g.task AND a.attempt = g.attempt AND NOT a.matched) AS stray
FROM g

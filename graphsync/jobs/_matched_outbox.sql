-- with: keyed_outbox, keyed_acks
-- Outbox rows with the number of matching acknowledgements by status.
SELECT o.request_id, o.delivery_id, o.task, o.attempt, o."timestamp", o.sent_at, o.k1, o.k2, o.k3, o.k4, o.k5,
       count(a.ack_id) AS acks, count(a.ack_id) FILTER (WHERE a.status = 'SUCCESS') AS ok_acks,
       count(a.ack_id) FILTER (WHERE a.status = 'FAILURE') AS failed_acks, min(a.acked_at) AS first_acked_at
FROM keyed_outbox o LEFT JOIN keyed_acks a
  ON a.delivery_id = o.delivery_id AND a.task = o.task AND a.attempt = o.attempt AND a."timestamp" = o."timestamp"
 AND a.k1 = o.k1 AND a.k2 = o.k2 AND a.k3 = o.k3 AND a.k4 = o.k4 AND a.k5 = o.k5
GROUP BY ALL

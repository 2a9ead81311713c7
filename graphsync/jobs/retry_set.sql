-- with: matched_outbox
SELECT request_id, delivery_id, task, attempt, CASE WHEN failed_acks > 0 THEN 'failed' ELSE 'unacknowledged' END AS reason
FROM matched_outbox WHERE ok_acks = 0

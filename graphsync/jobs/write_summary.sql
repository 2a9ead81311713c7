-- with: matched_outbox
SELECT delivery_id, task, attempt, CASE WHEN count(*) FILTER (WHERE ok_acks = 0) = 0 THEN 'SUCCESS' ELSE 'FAILURE' END AS status,
       count(*) FILTER (WHERE ok_acks > 0) AS "successCount", count(*) FILTER (WHERE ok_acks = 0) AS "failureCount"
FROM matched_outbox GROUP BY ALL

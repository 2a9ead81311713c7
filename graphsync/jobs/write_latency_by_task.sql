-- with: matched_outbox
SELECT task, attempt, count(*) AS acked, min(epoch_ms(first_acked_at) - epoch_ms(sent_at)) AS min_ms,
       max(epoch_ms(first_acked_at) - epoch_ms(sent_at)) AS max_ms, avg(epoch_ms(first_acked_at) - epoch_ms(sent_at)) AS mean_ms
FROM matched_outbox WHERE acks > 0 GROUP BY ALL

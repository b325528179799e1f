SELECT run_id, topic, count(attempt_id) AS sent, count(error_text) AS failed,
       coalesce((epoch_us(max(attempted_at)) - epoch_us(min(attempted_at))) / 1e6, 0) AS seconds,
       if(seconds = 0, 0, sent / seconds) AS throughput
FROM load_runs
LEFT JOIN (SELECT DISTINCT * FROM send_attempts) USING (run_id)
GROUP BY run_id, topic

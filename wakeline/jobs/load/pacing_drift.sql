SELECT run_id, worker_no, count(*) AS attempts, rate_per_thread::BIGINT * duration_seconds AS planned,
       max(drift) AS max_drift_us, avg(drift) AS mean_drift_us, arg_max(drift, k) AS last_drift_us,
       count(*) FILTER (WHERE drift > 100000) AS late_attempts
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, worker_no ORDER BY attempted_at, attempt_id) - 1 AS k,
           epoch_us(attempted_at) - epoch_us(started_at) - k * (1000000000 // rate_per_thread) // 1000 AS drift
    FROM (SELECT DISTINCT * FROM send_attempts)
    JOIN load_runs USING (run_id)
    WHERE rate_per_thread > 0
)
GROUP BY ALL

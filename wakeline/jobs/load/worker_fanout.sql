SELECT topic, time_bucket(INTERVAL 1 MINUTE, due_at) AS minute_start, count(*) AS records,
       count(DISTINCT job_id) AS jobs, count(DISTINCT (job_id, worker_no)) AS workers, max(in_second) AS peak_per_sec
FROM (
    SELECT *, count(*) OVER (PARTITION BY topic, time_bucket(INTERVAL 1 SECOND, due_at)) AS in_second
    FROM scheduled_records
)
GROUP BY ALL

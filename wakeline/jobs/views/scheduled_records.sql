-- One row for every record of every valid job with a duration.
SELECT job_id, worker_no, seq, topic,
       seq * 1000000000 // rate AS due_after_ns,
       submitted_at + to_microseconds(seq * 1000000 // rate) AS due_at
FROM (
    SELECT *, unnest(range(rate * duration_seconds)) AS seq
    FROM (
        SELECT *, worker.topic, coalesce(worker.messages_per_second, 1) AS rate
        FROM (
            SELECT job_id, submitted_at, duration_seconds,
                   unnest(workers) AS worker, (generate_subscripts(workers, 1) - 1)::INTEGER AS worker_no
            FROM checked_jobs
            WHERE problem IS NULL AND duration_seconds > 0
        )
    )
)

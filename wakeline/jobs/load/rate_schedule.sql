SELECT job_id, worker_no, seq, topic, due_after_ns, due_at
FROM scheduled_records

SELECT job_id, problem IS NULL AS is_valid, problem,
       CASE WHEN is_valid THEN len(workers)::INTEGER END AS worker_count,
       CASE WHEN is_valid
            THEN list_sum(list_transform(workers, lambda worker: coalesce(worker.messages_per_second, 1)))::BIGINT
       END AS total_rate,
       CASE WHEN duration_seconds > 0 THEN total_rate * duration_seconds END AS planned_records
FROM checked_jobs

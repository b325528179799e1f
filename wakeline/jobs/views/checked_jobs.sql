-- Every load job with its first problem, if it has one.
SELECT *,
       CASE
           WHEN NOT regexp_matches(coalesce(bootstrap_servers, ''), '\S') THEN 'no_servers'
           WHEN duration_seconds < 0 THEN 'negative_duration'
           WHEN coalesce(len(workers), 0) = 0 THEN 'no_workers'
           ELSE list_any_value(list_transform(workers, lambda worker: CASE
               WHEN worker IS NULL THEN 'null_worker'
               WHEN NOT regexp_matches(coalesce(worker.topic, ''), '\S') THEN 'no_topic'
               WHEN worker.messages_per_second < 1 THEN 'bad_rate'
           END))
       END AS problem
FROM load_jobs

SELECT consumer_group, topic, log_partition, time_bucket(INTERVAL 1 HOUR, sample_ts) AS hour_start,
       count(*) AS samples, min(consumer_lag) AS min_lag, max(consumer_lag) AS max_lag, avg(consumer_lag) AS mean_lag,
       list(consumer_lag ORDER BY consumer_lag)[(95 * count(*) + 99) // 100] AS p95_lag,
       last(consumer_lag ORDER BY micros) AS last_lag,
       last(committed_offset ORDER BY micros) AS last_committed_offset
FROM group_scrapes
WHERE consumer_lag IS NOT NULL
GROUP BY ALL

SELECT time_bucket(INTERVAL 30 SECONDS, log_ts) AS batch_start, topic, log_partition,
       max(log_offset) + 1 AS next_offset, count(*) AS records
FROM log_records
GROUP BY ALL

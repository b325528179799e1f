WITH waits AS (
    SELECT consumer_group, topic, log_ts,
           arg_min(committed_at, commit_seq) FILTER (WHERE next_offset > log_offset) AS consumed_at
    FROM log_records
    JOIN offset_commits USING (topic, log_partition)
    GROUP BY consumer_group, topic, log_partition, log_offset, log_ts
), hours AS (
    SELECT consumer_group, topic, time_bucket(INTERVAL 1 HOUR, log_ts) AS hour_start,
           count(*) AS records, count(consumed_at) AS consumed,
           list_sort(list(date_diff('millisecond', timezone('UTC', log_ts), timezone('UTC', consumed_at)))) AS delays
    FROM waits
    GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[(50 * consumed + 99) // 100] AS p50_ms,
       delays[(95 * consumed + 99) // 100] AS p95_ms,
       delays[consumed] AS max_ms
FROM hours

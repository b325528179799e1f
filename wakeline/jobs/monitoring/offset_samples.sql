WITH times AS (
    SELECT time_bucket(INTERVAL 30 SECONDS, ts - INTERVAL 1 MICROSECOND) + INTERVAL 30 SECONDS AS tick
    FROM (SELECT log_ts AS ts FROM log_records UNION ALL SELECT committed_at FROM offset_commits)
), grid AS (
    SELECT unnest((
               SELECT generate_series(
                   greatest(min(tick), max(tick) - INTERVAL 168 HOURS), max(tick), INTERVAL 30 SECONDS
               )
               FROM times
           )) AS sample_ts,
           consumer_group, topic, log_partition
    FROM group_positions
), readings AS (
    SELECT *,
           (SELECT max(log_offset) + 1 FROM log_records record
            WHERE record.topic = grid.topic AND record.log_partition = grid.log_partition AND log_ts <= sample_ts
           ) AS end_offset,
           (SELECT arg_max(next_offset, commit_seq) FROM offset_commits made
            WHERE made.consumer_group = grid.consumer_group AND made.topic = grid.topic
              AND made.log_partition = grid.log_partition AND committed_at <= sample_ts
           ) AS committed_offset
    FROM grid
)
SELECT *, if(end_offset < committed_offset, 0, end_offset - committed_offset) AS consumer_lag
FROM readings

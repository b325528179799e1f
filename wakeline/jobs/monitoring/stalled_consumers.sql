WITH marked AS (
    SELECT *,
           if(lag(consumer_lag) OVER series > 0
              AND lag(committed_offset) OVER series = committed_offset
              AND micros - lag(micros) OVER series <= 120000000, 0, 1) AS opens
    FROM group_scrapes
    WHERE consumer_lag IS NOT NULL AND committed_offset IS NOT NULL
    WINDOW series AS (PARTITION BY consumer_group, topic, log_partition ORDER BY micros)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY consumer_group, topic, log_partition ORDER BY micros) AS stall
    FROM marked
    WHERE consumer_lag > 0
)
SELECT consumer_group, topic, log_partition, min(sample_ts) AS started_at, max(sample_ts) AS ended_at,
       committed_offset, count(*) AS samples,
       arg_max(consumer_lag, micros) - arg_min(consumer_lag, micros) AS lag_growth
FROM numbered
GROUP BY consumer_group, topic, log_partition, stall, committed_offset
HAVING max(micros) - min(micros) >= 120000000

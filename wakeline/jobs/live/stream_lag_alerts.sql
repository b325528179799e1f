SELECT consumer_group, topic, log_partition, sample_ts,
       if(consumer_lag > 10, 'firing', 'resolved') AS notice,
       consumer_lag,
       if(consumer_lag > 10, sample_ts, lag(sample_ts) OVER series) AS firing_since
FROM (
    SELECT *
    FROM group_scrapes
    WHERE consumer_lag > 10 OR consumer_lag <= 2
    QUALIFY (consumer_lag > 10)
        != lag(consumer_lag > 10, 1, false) OVER (PARTITION BY consumer_group, topic, log_partition ORDER BY micros)
)
WINDOW series AS (PARTITION BY consumer_group, topic, log_partition ORDER BY micros)

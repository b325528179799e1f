WITH marked AS (
    SELECT *,
           if(lag(consumer_lag) OVER series > 10 AND micros - lag(micros) OVER series <= 120000000, 0, 1) AS opens,
           lead(micros) OVER series IS NULL AS is_last
    FROM group_scrapes
    WHERE consumer_lag IS NOT NULL
    WINDOW series AS (PARTITION BY consumer_group, topic, log_partition ORDER BY micros)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY consumer_group, topic, log_partition ORDER BY micros) AS episode
    FROM marked
    WHERE consumer_lag > 10
)
SELECT consumer_group, topic, log_partition, min(sample_ts) AS started_at, max(sample_ts) AS ended_at,
       count(*) AS samples, max(consumer_lag) AS peak_lag,
       first(sample_ts ORDER BY consumer_lag DESC, micros) AS peak_at, bool_or(is_last) AS is_open
FROM numbered
GROUP BY consumer_group, topic, log_partition, episode
HAVING max(micros) - min(micros) >= 120000000

WITH totals AS (
    SELECT consumer_group, topic, sample_ts, micros, sum(greatest(consumer_lag, 0))::BIGINT AS total_lag
    FROM group_scrapes
    WHERE consumer_lag IS NOT NULL
    GROUP BY ALL
), drains AS (
    SELECT now.consumer_group, now.topic, now.sample_ts, now.total_lag,
           arg_min((base.total_lag - now.total_lag) / ((now.micros - base.micros) / 1e6), base.micros) AS drain_per_sec
    FROM totals now
    LEFT JOIN totals base
      ON base.consumer_group = now.consumer_group AND base.topic = now.topic
     AND base.micros >= now.micros - 600000000 AND base.micros < now.micros
    GROUP BY ALL
)
SELECT *,
       CASE WHEN total_lag = 0 THEN 0 WHEN drain_per_sec > 0 THEN total_lag / drain_per_sec END AS seconds_to_catch_up
FROM drains

SELECT consumer_group, topic, sample_ts, total_lag, committed_total, end_total,
       if(end_total < committed_total, 0, end_total - committed_total) AS checked_lag,
       commit_per_sec, 60 * commit_per_sec AS commit_per_min, produce_per_min
FROM (
    SELECT consumer_group, topic, sample_ts,
           sum(consumer_lag)::BIGINT AS total_lag, sum(committed_offset)::BIGINT AS committed_total
    FROM group_scrapes
    WHERE committed_offset IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT consumer_group, topic, sample_ts, sum(rate) AS commit_per_sec FROM commit_speeds GROUP BY ALL
) USING (consumer_group, topic, sample_ts)
LEFT JOIN (
    SELECT topic, sample_ts, sum(end_offset)::BIGINT AS end_total FROM topic_scrapes GROUP BY ALL
) USING (topic, sample_ts)
LEFT JOIN (
    SELECT topic, sample_ts, 60 * sum(rate) AS produce_per_min FROM produce_speeds GROUP BY ALL
) USING (topic, sample_ts)

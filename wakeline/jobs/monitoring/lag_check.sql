WITH committed AS (SELECT * FROM group_scrapes WHERE committed_offset IS NOT NULL)
SELECT consumer_group, topic, sample_ts, end_total, committed_total,
       greatest(end_total - committed_total, 0) AS checked_lag,
       reported_lag,
       checked_lag IS NOT DISTINCT FROM reported_lag AS agrees
FROM (SELECT DISTINCT consumer_group, topic, sample_ts FROM committed)
JOIN (
    SELECT topic, sample_ts, sum(end_offset)::BIGINT AS end_total
    FROM topic_scrapes
    WHERE end_offset IS NOT NULL
    GROUP BY ALL
) USING (topic, sample_ts)
JOIN (
    SELECT consumer_group, sample_ts,
           sum(committed_offset)::BIGINT AS committed_total, sum(consumer_lag)::BIGINT AS reported_lag
    FROM committed
    GROUP BY ALL
) USING (consumer_group, sample_ts)

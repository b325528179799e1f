SELECT consumer_group, sample_ts,
       sum(consumer_lag)::BIGINT AS total_lag, sum(committed_offset)::BIGINT AS committed_total, count(*) AS partitions
FROM group_scrapes
WHERE committed_offset IS NOT NULL
GROUP BY ALL

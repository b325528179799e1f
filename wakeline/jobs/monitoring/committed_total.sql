SELECT consumer_group, sample_ts, sum(committed_offset)::BIGINT AS committed_total
FROM group_scrapes
WHERE committed_offset IS NOT NULL
GROUP BY ALL

SELECT consumer_group, topic, log_partition, committed_offset, end_offset,
       CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - committed_offset, 0) END AS consumer_lag
FROM group_positions
LEFT JOIN log_ends USING (topic, log_partition)

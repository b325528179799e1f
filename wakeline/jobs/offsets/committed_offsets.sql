SELECT *
FROM group_positions
JOIN (
    SELECT consumer_group, topic, log_partition, count(DISTINCT commit_seq) AS commits FROM offset_commits GROUP BY ALL
) USING (consumer_group, topic, log_partition)

-- Each group's last commit on each partition.
SELECT consumer_group, topic, log_partition, next_offset AS committed_offset, commit_seq, committed_at
FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, log_partition ORDER BY commit_seq DESC) = 1

SELECT *,
       (SELECT count(*) FROM log_records record
        WHERE record.topic = rewind.topic AND record.log_partition = rewind.log_partition
          AND log_offset >= to_offset AND log_offset < from_offset) AS replayed_records
FROM (
    SELECT commit_seq, consumer_group, topic, log_partition, committed_at,
           lag(next_offset) OVER (PARTITION BY consumer_group, topic, log_partition ORDER BY commit_seq) AS from_offset,
           next_offset AS to_offset
    FROM (SELECT DISTINCT * FROM offset_commits)
) rewind
WHERE to_offset < from_offset

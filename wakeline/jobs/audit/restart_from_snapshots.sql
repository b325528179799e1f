SELECT consumer_group, topic, log_partition, file_name,
       coalesce(min(log_offset) FILTER (WHERE log_offset >= saved), saved) AS restart_offset,
       count(*) FILTER (WHERE log_offset >= saved) AS records_to_read,
       CASE WHEN count(log_offset) > 0 THEN greatest(min(log_offset) - saved, 0) END AS expired_offsets
FROM (
    SELECT consumer_group, topic, log_partition, file_name, number AS saved
    FROM snapshot_entries
    WHERE kind = 'offsets'
    QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, log_partition ORDER BY file_name DESC) = 1
)
LEFT JOIN log_records USING (topic, log_partition)
GROUP BY consumer_group, topic, log_partition, file_name, saved

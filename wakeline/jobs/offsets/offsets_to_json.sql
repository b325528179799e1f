SELECT consumer_group,
       '{' || string_agg(to_json(topic) || ':{' || offsets || '}', ',' ORDER BY topic) || '}' AS offsets_json,
       sum(entries)::BIGINT AS partitions
FROM (
    SELECT consumer_group, topic, count(*) AS entries,
           string_agg('"' || log_partition || '":' || committed_offset, ',' ORDER BY log_partition::VARCHAR) AS offsets
    FROM group_positions
    GROUP BY ALL
)
GROUP BY consumer_group

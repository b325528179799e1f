WITH topics AS (
    SELECT consumer_group, topic, sum(lag) AS total,
           string_agg('"' || log_partition || '":' || lag, ',' ORDER BY log_partition::VARCHAR) AS lags
    FROM (
        SELECT *, greatest(end_offset - committed_offset, 0) AS lag
        FROM group_positions JOIN log_ends USING (topic, log_partition)
    )
    GROUP BY ALL
)
SELECT consumer_group, coalesce(sum(total), 0)::BIGINT AS total_lag,
       concat('{"consumerGroup":', to_json(consumer_group), ',"totalLag":', total_lag, ',"partitions":{',
              string_agg(to_json(topic) || ':{' || lags || '}', ',' ORDER BY topic), '}}') AS report_json
FROM (SELECT DISTINCT consumer_group FROM offset_commits)
LEFT JOIN topics USING (consumer_group)
GROUP BY consumer_group

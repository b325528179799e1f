WITH calls AS (
    SELECT consumer_group, committed_at, topic, log_partition, arg_max(next_offset, commit_seq) AS next_offset
    FROM offset_commits
    GROUP BY ALL
), lags AS (
    SELECT *,
           greatest(0, (
               SELECT max(log_offset) + 1 FROM log_records record
               WHERE record.topic = calls.topic AND record.log_partition = calls.log_partition
                 AND log_ts <= committed_at
           ) - next_offset) AS lag
    FROM calls
), topics AS (
    SELECT consumer_group, committed_at, topic, sum(lag) AS total,
           string_agg('"' || log_partition || '":' || next_offset, ',' ORDER BY log_partition::VARCHAR) AS offsets,
           string_agg('"' || log_partition || '":' || lag, ',' ORDER BY log_partition::VARCHAR) AS lags
    FROM lags
    GROUP BY ALL
)
SELECT consumer_group,
       '{' || string_agg(to_json(topic) || ':{' || offsets || '}', ',' ORDER BY topic) || '}' AS offsets_json,
       concat('{"consumerGroup":', to_json(consumer_group), ',"totalLag":', sum(total), ',"partitions":{',
              string_agg(to_json(topic) || ':{' || lags || '}', ',' ORDER BY topic), '}}') AS commit_result_json,
       strftime(timezone('UTC', topics.committed_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS committed_at
FROM topics
GROUP BY consumer_group, topics.committed_at

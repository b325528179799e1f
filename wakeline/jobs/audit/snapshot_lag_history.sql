WITH totals AS (
    SELECT file_name, try_cast(commit_result_json AS JSON) -> '$.totalLag' AS total FROM offset_snapshots
), reports AS (
    SELECT file_name,
           any_value(total)::BIGINT AS reported_lag,
           coalesce(sum(number), 0)::BIGINT AS summed_lag,
           count(number) AS partitions,
           first(topic ORDER BY number DESC, topic, log_partition) AS worst_topic,
           first(log_partition ORDER BY number DESC, topic, log_partition) AS worst_partition
    FROM totals
    JOIN snapshot_documents USING (file_name)
    LEFT JOIN snapshot_entries USING (file_name, kind)
    WHERE kind = 'lags' AND is_valid AND json_type(total) IN ('BIGINT', 'UBIGINT')
    GROUP BY file_name
)
SELECT file_name, consumer_group,
       CASE WHEN regexp_matches(committed_at, ':\d\d(\.\d+)?(Z|[+-][\d:]+)$')
            THEN try_cast(committed_at AS TIMESTAMPTZ) END AS committed_at,
       reported_lag, summed_lag, partitions, worst_topic, worst_partition,
       reported_lag = summed_lag AS is_consistent
FROM offset_snapshots
LEFT JOIN reports USING (file_name)

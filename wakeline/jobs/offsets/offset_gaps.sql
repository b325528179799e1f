SELECT topic, log_partition,
       lag(log_offset) OVER by_offset + 1 AS gap_start,
       log_offset - 1 AS gap_end,
       log_offset - lag(log_offset) OVER by_offset - 1 AS missing,
       CASE WHEN is_landed != lag(is_landed) OVER by_offset THEN 'between' WHEN is_landed THEN 'table' ELSE 'log' END
           AS place
FROM (
    SELECT topic, log_partition, log_offset, bool_or(is_landed) AS is_landed
    FROM (
        SELECT topic, log_partition, log_offset, false AS is_landed FROM log_records
        UNION ALL
        SELECT kafka_topic, kafka_partition, kafka_offset, true FROM landed_changes
    )
    GROUP BY ALL
)
WINDOW by_offset AS (PARTITION BY topic, log_partition ORDER BY log_offset)
QUALIFY missing > 0

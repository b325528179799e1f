-- The position after the last record of each partition.
SELECT topic, log_partition, max(log_offset) + 1 AS end_offset
FROM log_records
GROUP BY ALL

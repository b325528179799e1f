WITH batches AS (
    SELECT iceberg_written_at, sum(landed)::BIGINT AS landed_rows, count(*) AS partitions,
           list_sort(list([kafka_topic, kafka_partition::VARCHAR, next_offset::VARCHAR])) AS entries
    FROM (
        SELECT iceberg_written_at, kafka_topic, kafka_partition,
               max(kafka_offset) + 1 AS next_offset, count(*) AS landed
        FROM landed_changes
        GROUP BY ALL
    )
    GROUP BY ALL
), files AS (
    SELECT file_name, list_sort(list([topic, log_partition::VARCHAR, number::VARCHAR])) AS entries
    FROM snapshot_entries
    WHERE kind = 'offsets'
    GROUP BY ALL
)
SELECT iceberg_written_at, landed_rows, partitions, count(file_name) AS snapshots, min(file_name) AS first_file,
       CASE count(file_name) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'repeated' END AS verdict
FROM batches
LEFT JOIN files USING (entries)
GROUP BY ALL

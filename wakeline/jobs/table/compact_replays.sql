SELECT *, count(*) OVER (PARTITION BY kafka_topic, kafka_partition, kafka_offset) AS copies
FROM landed_changes
QUALIFY row_number() OVER (PARTITION BY kafka_topic, kafka_partition, kafka_offset ORDER BY iceberg_written_at) = 1

-- Each log position once, by its earliest-written row.
SELECT *
FROM landed_images
QUALIFY row_number() OVER (PARTITION BY kafka_topic, kafka_partition, kafka_offset ORDER BY iceberg_written_at) = 1

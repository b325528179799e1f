SELECT iceberg_written_at, count(*) AS landed_rows,
       count(*) FILTER (WHERE iceberg_written_at > first_written_at) AS replayed_rows,
       count(DISTINCT (kafka_topic, kafka_partition)) AS partitions,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts, count(DISTINCT event_date) AS event_days,
       written_ms - lag(written_ms) OVER (ORDER BY iceberg_written_at) AS since_previous_ms
FROM (
    SELECT *, min(iceberg_written_at) OVER (PARTITION BY kafka_topic, kafka_partition, kafka_offset) AS first_written_at
    FROM landed_images
)
GROUP BY iceberg_written_at, written_ms

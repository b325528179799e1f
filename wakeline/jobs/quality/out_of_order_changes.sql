SELECT kafka_topic, kafka_partition, kafka_offset, customer_id, source_commit_scn,
       max(source_commit_scn) OVER (
           PARTITION BY customer_id ORDER BY iceberg_written_at, kafka_topic, kafka_partition, kafka_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_seen_scn,
       coalesce(source_commit_scn < max(source_commit_scn) OVER (
           PARTITION BY customer_id ORDER BY epoch_us(iceberg_written_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), false) AS crosses_batches
FROM unique_changes
WHERE customer_id IS NOT NULL AND source_commit_scn IS NOT NULL
QUALIFY source_commit_scn < newest_seen_scn

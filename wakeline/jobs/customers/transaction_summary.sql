SELECT source_db, transaction_id, source_commit_scn, count(*) AS changes, count(*) FILTER (WHERE op = 'd') AS deletes,
       count(DISTINCT customer_id) AS customers, count(DISTINCT (kafka_topic, kafka_partition)) AS partitions,
       count(DISTINCT iceberg_written_at) AS batches, max(iceberg_written_at) AS complete_at,
       max(written_ms) - min(written_ms) AS partial_ms
FROM unique_changes
WHERE transaction_id IS NOT NULL
GROUP BY ALL

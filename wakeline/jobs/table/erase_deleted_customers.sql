WITH gone AS (
    SELECT customer_id FROM effective_changes GROUP BY customer_id HAVING arg_max(is_delete, source_rank)
)
SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, op, transaction_id,
       source_db, source_schema, source_table, source_scn, source_commit_scn, ts_ms, event_ts, iceberg_written_at,
       if(is_erased, NULL, before_json) AS before_json, if(is_erased, NULL, after_json) AS after_json, is_erased
FROM (
    SELECT *, coalesce(before_id IN (FROM gone) OR after_id IN (FROM gone), false) AS is_erased FROM landed_images
)

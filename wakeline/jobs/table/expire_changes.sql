SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, op, transaction_id, source_db, source_schema,
       source_table, source_scn, source_commit_scn, ts_ms, event_ts, iceberg_written_at, before_json, after_json,
       is_old AS is_baseline
FROM (
    SELECT *,
           timezone('UTC', coalesce(event_ts, kafka_timestamp))::DATE < (SELECT max(write_date) - 7 FROM landed_images)
               AS is_old
    FROM unique_changes
    LEFT JOIN (SELECT kafka_topic, kafka_partition, kafka_offset, source_rank FROM effective_changes)
        USING (kafka_topic, kafka_partition, kafka_offset)
)
QUALIFY NOT is_old OR source_rank = max(source_rank) OVER (PARTITION BY customer_id, is_old)

SELECT kafka_topic, kafka_partition, kafka_offset,
       first(kafka_partition) OVER same AS original_partition,
       first(kafka_offset) OVER same AS original_offset,
       count(*) OVER same AS copies
FROM unique_changes
WHERE before_json IS NOT NULL OR after_json IS NOT NULL
WINDOW same AS (
    PARTITION BY kafka_topic, op, transaction_id, source_db, source_schema, source_table, source_scn,
                 source_commit_scn, ts_ms, before_json, after_json
    ORDER BY kafka_timestamp, kafka_partition, kafka_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER same > 1

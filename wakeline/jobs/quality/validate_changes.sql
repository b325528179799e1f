SELECT *
FROM (
    SELECT kafka_topic, kafka_partition, kafka_offset,
           unnest([
               CASE WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op' END,
               CASE WHEN event_ts IS NULL THEN 'no_event_time' END,
               CASE WHEN event_ts > kafka_timestamp + INTERVAL 60 SECONDS THEN 'future_event' END,
               CASE WHEN year(event_date) < 2000 THEN 'ancient_event' END,
               CASE WHEN source_db IS NULL OR source_schema IS NULL OR source_table IS NULL THEN 'no_source' END,
               CASE WHEN source_commit_scn IS NULL THEN 'no_commit_scn' END,
               CASE WHEN op IN ('u', 'd') AND before_image IS NULL THEN 'no_before' END,
               CASE WHEN op IN ('c', 'r', 'u') AND after_image IS NULL THEN 'no_after' END,
               CASE WHEN before_image IS NOT NULL AND before_id IS NULL
                      OR after_image IS NOT NULL AND after_id IS NULL THEN 'no_id' END,
               CASE WHEN before_id != after_id THEN 'id_changed' END
           ]) AS rule_name
    FROM unique_changes
)
WHERE rule_name IS NOT NULL

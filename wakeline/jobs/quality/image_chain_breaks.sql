SELECT own.kafka_topic, own.kafka_partition, own.kafka_offset, own.customer_id,
       CASE WHEN earlier.is_delete AND own.op IN ('u', 'd') THEN 'after_delete'
            WHEN NOT earlier.is_delete AND own.op = 'c' THEN 'created_twice'
            WHEN NOT earlier.is_delete AND own.op IN ('u', 'd') AND own.before_json != earlier.after_json
            THEN 'image_differs' END AS kind,
       own.source_commit_scn, earlier.source_commit_scn AS previous_commit_scn
FROM effective_changes own
JOIN effective_changes earlier ON earlier.customer_id = own.customer_id AND earlier.source_rank = own.source_rank - 1
WHERE kind IS NOT NULL
  AND (own.op, own.ts_ms, own.before_json, own.after_json)
      IS DISTINCT FROM (earlier.op, earlier.ts_ms, earlier.before_json, earlier.after_json)

-- The changes that alter a known customer, numbered per customer in source order.
SELECT *,
       op IS NOT DISTINCT FROM 'd' AS is_delete,
       CASE WHEN json_type(after_image, '$.status') = 'VARCHAR' THEN after_image ->> '$.status' END AS status,
       CASE WHEN json_type(after_image, '$.email') = 'VARCHAR' THEN after_image ->> '$.email' END AS email,
       CASE WHEN json_type(after_image, '$.credit_limit') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (after_image ->> '$.credit_limit')::DOUBLE END AS credit_limit,
       row_number() OVER (
           PARTITION BY customer_id
           ORDER BY source_commit_scn NULLS FIRST, ts_ms NULLS FIRST, kafka_topic, kafka_partition, kafka_offset
       ) AS source_rank
FROM unique_changes
WHERE customer_id IS NOT NULL AND (op = 'd' OR after_image IS NOT NULL)

-- Every landed row with its images (null unless they are JSON objects), their ids, and its times in UTC.
SELECT *,
       coalesce(after_id, before_id) AS customer_id,
       timezone('UTC', event_ts)::DATE AS event_date,
       timezone('UTC', iceberg_written_at)::DATE AS write_date,
       epoch_ms(date_trunc('millisecond', timezone('UTC', event_ts))) AS event_ms,
       epoch_ms(date_trunc('millisecond', timezone('UTC', kafka_timestamp))) AS log_ms,
       epoch_ms(date_trunc('millisecond', timezone('UTC', iceberg_written_at))) AS written_ms
FROM (
    SELECT *,
           CASE WHEN json_type(before_image, '$.id') = 'VARCHAR' THEN before_image ->> '$.id' END AS before_id,
           CASE WHEN json_type(after_image, '$.id') = 'VARCHAR' THEN after_image ->> '$.id' END AS after_id
    FROM (
        SELECT *,
               CASE WHEN json_type(try_cast(before_json AS JSON)) = 'OBJECT' THEN before_json END AS before_image,
               CASE WHEN json_type(try_cast(after_json AS JSON)) = 'OBJECT' THEN after_json END AS after_image
        FROM landed_changes
    )
)

SELECT topic, log_partition, records, value_bytes,
       records / avg(records) OVER (PARTITION BY topic) AS skew,
       distinct_keys, null_keys, hex(record_key) AS top_key_hex, coalesce(key_records, 0) AS top_key_records
FROM (
    SELECT topic, log_partition, count(*) AS records,
           coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
           count(DISTINCT record_key) AS distinct_keys, count(*) - count(record_key) AS null_keys
    FROM log_records
    GROUP BY ALL
)
LEFT JOIN (
    SELECT topic, log_partition, record_key, count(*) AS key_records
    FROM log_records
    WHERE record_key IS NOT NULL
    GROUP BY topic, log_partition, record_key
    QUALIFY row_number() OVER (PARTITION BY topic, log_partition ORDER BY count(*) DESC, record_key) = 1
) USING (topic, log_partition)

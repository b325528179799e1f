SELECT topic, log_partition, log_offset, log_ts,
       hex(record_key) AS key_hex, octet_length(record_value)::INTEGER AS value_bytes
FROM log_records

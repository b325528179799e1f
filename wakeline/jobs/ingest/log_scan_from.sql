SELECT topic, log_partition, log_offset, log_ts,
       hex(record_key) AS key_hex, octet_length(record_value)::INTEGER AS value_bytes
FROM log_records
LEFT JOIN (SELECT * FROM group_positions WHERE consumer_group = 'risk-scoring') USING (topic, log_partition)
WHERE committed_offset IS NULL OR log_offset >= committed_offset

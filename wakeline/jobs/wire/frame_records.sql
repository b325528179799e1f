SELECT *, (length(value_hex) // 2)::INTEGER AS value_bytes
FROM (
    SELECT topic, log_partition, log_offset,
           coalesce(hex(record_value) NOT LIKE '00%', false) AS was_changed,
           if(was_changed, '00000000010204', '') || hex(record_value) AS value_hex
    FROM log_records
)

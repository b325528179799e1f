SELECT topic, log_partition, log_offset, log_ts, octet_length(record_value)::INTEGER AS value_bytes
FROM log_records own
WHERE NOT EXISTS (
    SELECT 1
    FROM log_records earlier
    WHERE earlier.topic = own.topic AND earlier.log_partition = own.log_partition
      AND earlier.record_key IS NOT DISTINCT FROM own.record_key
      AND earlier.record_value = own.record_value AND octet_length(earlier.record_value) > 0
      AND earlier.log_offset < own.log_offset
      AND earlier.log_ts >= own.log_ts - INTERVAL 168 HOURS
)

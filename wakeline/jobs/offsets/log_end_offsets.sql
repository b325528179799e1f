SELECT topic, log_partition, min(log_offset) AS start_offset, max(log_offset) + 1 AS end_offset, count(*) AS records,
       end_offset - start_offset - records AS unused_offsets, arg_max(log_ts, log_offset) AS last_record_ts
FROM log_records
GROUP BY topic, log_partition

SELECT *,
       date_diff(
           'millisecond', timezone('UTC', oldest_pending_ts), (SELECT timezone('UTC', max(log_ts)) FROM log_records)
       ) AS age_ms,
       oldest_pending_ts + INTERVAL 168 HOURS AS expires_at
FROM (
    SELECT consumer_group, reader.topic, reader.log_partition,
           count(log_offset) AS pending_records,
           coalesce(sum(octet_length(record_value)), 0)::BIGINT AS pending_bytes,
           min(log_ts) AS oldest_pending_ts
    FROM group_positions reader
    LEFT JOIN log_records record
      ON record.topic = reader.topic AND record.log_partition = reader.log_partition AND log_offset >= committed_offset
    GROUP BY ALL
)

WITH stays AS (
    SELECT topic, record_key, log_partition, count(*) AS records, min(log_ts) AS first_ts, max(log_ts) AS last_ts
    FROM log_records
    WHERE record_key IS NOT NULL
    GROUP BY ALL
), placements AS (
    SELECT topic, record_key, count(*) AS partitions, sum(records) - max(records) AS strays,
           bool_or(EXISTS (
               SELECT 1
               FROM stays other
               WHERE other.topic = own.topic AND other.record_key = own.record_key
                 AND other.log_partition != own.log_partition
                 AND other.first_ts <= own.last_ts AND own.first_ts <= other.last_ts
           )) AS is_interleaved
    FROM stays own
    GROUP BY topic, record_key
)
SELECT topic, count(*) AS keys, count(*) FILTER (WHERE partitions > 1) AS moved_keys,
       count(*) FILTER (WHERE is_interleaved) AS interleaved_keys, sum(strays)::BIGINT AS stray_records,
       hex(first(record_key ORDER BY strays DESC, record_key) FILTER (WHERE partitions > 1)) AS worst_key_hex
FROM placements
GROUP BY topic

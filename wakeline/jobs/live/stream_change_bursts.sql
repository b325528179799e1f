SELECT topic, hex(record_key) AS key_hex, min(log_ts) AS started_at, max(log_ts) AS ended_at,
       count(*) AS records, sum(coalesce(octet_length(record_value), 0))::BIGINT AS value_bytes
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY topic, record_key ORDER BY log_ts) AS burst
    FROM (
        SELECT *, if(epoch_us(log_ts) - epoch_us(lag(log_ts) OVER by_time) < 60000000, 0, 1) AS opens
        FROM log_records
        WHERE record_key IS NOT NULL
        WINDOW by_time AS (PARTITION BY topic, record_key ORDER BY log_ts)
    )
)
GROUP BY topic, record_key, burst
HAVING count(*) >= 3

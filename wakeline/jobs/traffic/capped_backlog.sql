-- Steps through the triggers with arrivals; those between them only drain the backlog.
WITH RECURSIVE arrivals AS (
    SELECT *, row_number() OVER by_time AS step,
           coalesce((epoch_us(trigger_ts) - epoch_us(lag(trigger_ts) OVER by_time)) // 30000000 - 1, 0) AS idle
    FROM (
        SELECT time_bucket(INTERVAL 30 SECONDS, log_ts) + INTERVAL 30 SECONDS AS trigger_ts, count(*) AS arrived
        FROM log_records
        GROUP BY ALL
    )
    WINDOW by_time AS (ORDER BY trigger_ts)
), queue AS (
    SELECT unnest([50, 500, 5000, 50000]) AS batch_cap, 0::BIGINT AS step, 0::BIGINT AS waiting
    UNION ALL
    SELECT batch_cap, arrivals.step, greatest(waiting - batch_cap * (idle + 1), 0) + arrived
    FROM queue
    JOIN arrivals ON arrivals.step = queue.step + 1
)
SELECT batch_cap, trigger_ts, arrived, least(waiting, batch_cap) AS taken, waiting - taken AS backlog,
       ceil(backlog / batch_cap)::BIGINT AS triggers_to_drain
FROM queue
JOIN arrivals USING (step)

WITH attempts AS (
    SELECT DISTINCT *, date_diff('millisecond', timezone('UTC', attempted_at), timezone('UTC', answered_at)) AS wait_ms
    FROM send_attempts
), steps AS (
    SELECT run_id, attempted_at AS moment, 1 AS step FROM attempts
    UNION ALL
    SELECT run_id, greatest(answered_at, attempted_at), -1 FROM attempts WHERE answered_at IS NOT NULL
), peaks AS (
    SELECT run_id, max(in_flight)::BIGINT AS peak_in_flight
    FROM (SELECT run_id, sum(step) OVER (PARTITION BY run_id ORDER BY moment) AS in_flight FROM steps)
    GROUP BY run_id
)
SELECT run_id, count(*) AS attempts, count(*) - count(wait_ms) AS unanswered,
       list_sort(list(wait_ms))[(50 * count(wait_ms) + 99) // 100] AS p50_ms,
       list_sort(list(wait_ms))[(99 * count(wait_ms) + 99) // 100] AS p99_ms,
       max(wait_ms) AS max_ms, peak_in_flight
FROM attempts
JOIN peaks USING (run_id)
GROUP BY run_id, peak_in_flight

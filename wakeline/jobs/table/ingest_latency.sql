SELECT kafka_topic, write_date, count(*) AS changes,
       min(written_ms - event_ms) AS min_ms, max(written_ms - event_ms) AS max_ms,
       avg(written_ms - event_ms) AS mean_ms,
       list_sort(list(written_ms - event_ms))[(50 * count(*) + 99) // 100] AS p50_ms,
       list_sort(list(written_ms - event_ms))[(95 * count(*) + 99) // 100] AS p95_ms,
       list_sort(list(log_ms - event_ms))[(95 * count(*) + 99) // 100] AS p95_to_log_ms,
       list_sort(list(written_ms - log_ms))[(95 * count(*) + 99) // 100] AS p95_to_table_ms
FROM unique_changes
WHERE event_ts IS NOT NULL
GROUP BY ALL

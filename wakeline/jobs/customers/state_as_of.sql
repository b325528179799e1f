SELECT customer_id, source_commit_scn, event_ts, after_json AS image_json,
       iceberg_written_at >= TIMESTAMPTZ '2025-03-06 00:00:00+00' AS landed_later
FROM effective_changes
WHERE event_ts < TIMESTAMPTZ '2025-03-06 00:00:00+00'
QUALIFY source_rank = max(source_rank) OVER (PARTITION BY customer_id) AND NOT is_delete

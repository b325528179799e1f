SELECT customer_id, status, email, credit_limit, source_commit_scn, event_ts, after_json AS image_json
FROM effective_changes
QUALIFY source_rank = max(source_rank) OVER (PARTITION BY customer_id) AND NOT is_delete

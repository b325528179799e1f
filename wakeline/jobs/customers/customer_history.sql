WITH altered AS (
    SELECT *, if(is_delete, 'deleted', after_json) AS state
    FROM effective_changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY source_rank)
)
SELECT customer_id, count(*) FILTER (WHERE NOT is_delete) OVER life AS version_no,
       source_commit_scn AS from_scn, lead(source_commit_scn) OVER life AS to_scn,
       event_ts AS valid_from, lead(event_ts) OVER life AS valid_to,
       lead(if(is_delete, 'delete', 'change')) OVER life AS ended_by,
       after_json AS image_json
FROM altered
WINDOW life AS (PARTITION BY customer_id ORDER BY source_rank)
QUALIFY NOT is_delete

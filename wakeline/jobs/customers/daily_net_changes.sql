SELECT write_date, customer_id,
       CASE WHEN old_json IS NULL THEN 'insert' WHEN new_json IS NULL THEN 'delete' ELSE 'update' END AS action,
       old_json, new_json, source_commit_scn
FROM (
    SELECT *, lag(new_json) OVER (PARTITION BY customer_id ORDER BY write_date) AS old_json
    FROM (
        SELECT days.write_date, days.customer_id, source_commit_scn,
               CASE WHEN NOT is_delete THEN after_json END AS new_json
        FROM (SELECT DISTINCT customer_id, write_date FROM effective_changes) days
        JOIN effective_changes known ON known.customer_id = days.customer_id AND known.write_date <= days.write_date
        QUALIFY row_number() OVER (PARTITION BY days.customer_id, days.write_date ORDER BY source_rank DESC) = 1
    )
)
WHERE old_json IS DISTINCT FROM new_json

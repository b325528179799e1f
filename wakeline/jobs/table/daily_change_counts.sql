SELECT event_date, source_db, source_schema, source_table, op,
       count(*) AS changes, max(iceberg_written_at) AS last_written_at
FROM unique_changes
GROUP BY ALL

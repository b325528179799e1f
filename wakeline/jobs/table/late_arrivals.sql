SELECT event_date, write_date, (write_date - event_date)::INTEGER AS days_late,
       count(*) AS changes, count(DISTINCT iceberg_written_at) AS batches,
       sum(count(*)) OVER (PARTITION BY event_date ORDER BY write_date) / sum(count(*)) OVER (PARTITION BY event_date)
           AS complete_share
FROM unique_changes
WHERE event_ts IS NOT NULL
GROUP BY event_date, write_date

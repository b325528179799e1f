SELECT kafka_topic, count(*) AS landed_rows, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM landed_changes
GROUP BY ALL

SELECT *
FROM landed_changes
WHERE event_ts >= TIMESTAMPTZ '2025-03-03 12:00:00+00' AND event_ts < TIMESTAMPTZ '2025-03-07 12:00:00+00'

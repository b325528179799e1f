SELECT envelope_id, ts_ms,
       CASE WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamptz(ts_ms * 1000) END AS event_ts
FROM outbox_envelopes

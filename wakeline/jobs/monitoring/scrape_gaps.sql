SELECT scrape_job, topic, log_partition, last_seen_at, resumed_at,
       floor((epoch_us(resumed_at) - epoch_us(last_seen_at)) / 30e6 + 0.5)::BIGINT - 1 AS missed_scrapes,
       offset_change
FROM (
    SELECT *, lag(sample_ts) OVER series AS last_seen_at, sample_ts AS resumed_at,
           end_offset - lag(end_offset) OVER series AS offset_change
    FROM (SELECT DISTINCT * FROM topic_samples WHERE end_offset IS NOT NULL)
    WINDOW series AS (PARTITION BY scrape_job, topic, log_partition ORDER BY sample_ts)
)
WHERE epoch_us(resumed_at) - epoch_us(last_seen_at) > 45000000

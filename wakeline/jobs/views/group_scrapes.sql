-- The main exporter's group samples, each once.
SELECT DISTINCT *, epoch_us(sample_ts) AS micros
FROM group_samples
WHERE scrape_job = 'kafka-exporter'

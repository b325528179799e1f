-- The main exporter's topic samples, each once.
SELECT DISTINCT *, epoch_us(sample_ts) AS micros
FROM topic_samples
WHERE scrape_job = 'kafka-exporter'

-- Growth per second of each series' end_offset over the samples of the last two minutes.
SELECT topic, log_partition, sample_ts,
       sum(CASE WHEN reading >= earlier THEN reading - earlier WHEN reading < earlier THEN reading END)
           / ((max(read_at) - min(read_at)) / 1e6) AS rate
FROM (
    SELECT topic, log_partition, now.sample_ts,
           past.micros AS read_at,
           past.end_offset AS reading,
           lag(past.end_offset) OVER (
               PARTITION BY topic, log_partition, now.micros ORDER BY past.micros
           ) AS earlier
    FROM topic_scrapes now
    JOIN topic_scrapes past USING (topic, log_partition)
    WHERE now.end_offset IS NOT NULL AND past.end_offset IS NOT NULL
      AND past.micros > now.micros - 120000000 AND past.micros <= now.micros
)
GROUP BY ALL
HAVING count(*) >= 2

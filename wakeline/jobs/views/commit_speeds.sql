-- Growth per second of each series' committed_offset over the samples of the last two minutes.
SELECT consumer_group, topic, log_partition, sample_ts,
       sum(CASE WHEN reading >= earlier THEN reading - earlier WHEN reading < earlier THEN reading END)
           / ((max(read_at) - min(read_at)) / 1e6) AS rate
FROM (
    SELECT consumer_group, topic, log_partition, now.sample_ts,
           past.micros AS read_at,
           past.committed_offset AS reading,
           lag(past.committed_offset) OVER (
               PARTITION BY consumer_group, topic, log_partition, now.micros ORDER BY past.micros
           ) AS earlier
    FROM group_scrapes now
    JOIN group_scrapes past USING (consumer_group, topic, log_partition)
    WHERE now.committed_offset IS NOT NULL AND past.committed_offset IS NOT NULL
      AND past.micros > now.micros - 120000000 AND past.micros <= now.micros
)
GROUP BY ALL
HAVING count(*) >= 2

SELECT topic, sample_ts, 60 * sum(rate) AS per_min, count(*) AS partitions
FROM produce_speeds
GROUP BY ALL

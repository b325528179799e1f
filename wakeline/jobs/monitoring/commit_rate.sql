SELECT consumer_group, sample_ts, sum(rate) AS per_sec, 60 * sum(rate) AS per_min, count(*) AS partitions
FROM commit_speeds
GROUP BY ALL

SELECT consumer_group, sample_ts, sum(rate) AS per_sec
FROM commit_speeds
GROUP BY ALL

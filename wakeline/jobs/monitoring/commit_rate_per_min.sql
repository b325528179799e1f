SELECT consumer_group, sample_ts, 60 * sum(rate) AS per_min
FROM commit_speeds
GROUP BY ALL

SELECT topic AS kafka_topic, log_partition AS kafka_partition, log_offset AS kafka_offset, log_ts AS kafka_timestamp
FROM log_records

-- The entries of valid documents; the last of a repeated key wins.
SELECT file_name, consumer_group, kind, topic, entry.key::INTEGER AS log_partition, entry.value::BIGINT AS number
FROM (
    SELECT file_name, consumer_group, kind, member.key AS topic, member.value AS partitions
    FROM snapshot_documents, json_each(CASE WHEN is_valid THEN document END) member
    QUALIFY row_number() OVER (PARTITION BY file_name, kind, member.key ORDER BY member.id DESC) = 1
), json_each(partitions) entry
QUALIFY row_number() OVER (PARTITION BY file_name, kind, topic, entry.key::INTEGER ORDER BY entry.id DESC) = 1

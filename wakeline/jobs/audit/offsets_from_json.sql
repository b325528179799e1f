SELECT file_name, consumer_group, topic, log_partition, number AS next_offset, true AS is_valid
FROM snapshot_entries
WHERE kind = 'offsets'
UNION ALL
SELECT file_name, consumer_group, NULL, NULL, NULL, false
FROM snapshot_documents
WHERE kind = 'offsets' AND NOT is_valid AND regexp_matches(document, '\S')

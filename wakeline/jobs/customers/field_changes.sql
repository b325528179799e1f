-- DuckDB reformats numbers, so this holds for images that write them in their shortest form.
SELECT kafka_topic, kafka_partition, kafka_offset, member.key AS field_name, customer_id,
       max(member.value ->> '$') FILTER (WHERE is_old) AS old_value,
       max(member.value ->> '$') FILTER (WHERE NOT is_old) AS new_value
FROM (
    SELECT kafka_topic, kafka_partition, kafka_offset, customer_id,
           unnest([before_image, after_image]) AS image, unnest([true, false]) AS is_old
    FROM unique_changes
    WHERE op = 'u' AND before_image IS NOT NULL AND after_image IS NOT NULL
), json_each(image) member
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value

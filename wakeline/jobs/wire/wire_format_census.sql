WITH split AS (
    SELECT *, hex(record_value) AS digits,
           regexp_extract_all(regexp_extract(digits[11:], '^(([89A-F].)*[0-7].)*'), '([89A-F].)*[0-7].') AS varints
    FROM log_records
), counted AS (
    SELECT *,
           list_sum(list_transform(
               regexp_extract_all(varints[1], '..'),
               lambda byte, place: ('0x' || byte)::INTEGER % 128 * 128 ** (place - 1)
           )) AS zigzag
    FROM split
), described AS (
    SELECT topic,
           CASE WHEN digits IS NULL THEN 'none'
                WHEN digits NOT LIKE '00%' THEN 'plain'
                WHEN zigzag % 2 = 0 AND zigzag / 2 < len(varints) THEN 'registry'
                ELSE 'bad_frame' END AS framing,
           CASE WHEN framing = 'registry'
                THEN (('0x' || digits[3:10])::BIGINT + 2147483648) % 4294967296 - 2147483648 END AS schema_id,
           decode(list_filter(headers, lambda entry: entry.key = 'content-type')[-1].value) AS content_type,
           coalesce(octet_length(record_value), 0) AS value_bytes
    FROM counted
)
SELECT topic, framing, schema_id, content_type,
       schema_id IN (SELECT schema_id FROM schema_versions) AS is_registered,
       count(*) AS records, sum(value_bytes)::BIGINT AS total_bytes, max(value_bytes)::INTEGER AS max_bytes
FROM described
GROUP BY topic, framing, schema_id, content_type

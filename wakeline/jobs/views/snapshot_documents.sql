-- Each snapshot's offsets document and the lags of its report, and whether they have the right shape.
SELECT file_name, consumer_group, kind, document,
       coalesce(
           json_valid(document)
           AND regexp_full_match(
               document,
               '\s*\{\s*("([^"\\]|\\.)*"\s*:\s*\{\s*("[+-]?\d+"\s*:\s*-?\d+\s*,?\s*)*\}\s*,?\s*)*\}\s*'
           )
           AND len(list_filter(
               regexp_extract_all(document, '"([+-]?\d+)"\s*:\s*-?\d', 1), lambda key: try_cast(key AS INTEGER) IS NULL
           )) = 0
           AND len(list_filter(
               regexp_extract_all(document, '"\s*:\s*(-?\d+)', 1), lambda number: try_cast(number AS BIGINT) IS NULL
           )) = 0,
           false
       ) AS is_valid
FROM (
    SELECT file_name, consumer_group, 'offsets' AS kind, offsets_json AS document
    FROM offset_snapshots
    UNION ALL
    SELECT file_name, consumer_group, 'lags', (try_cast(commit_result_json AS JSON) -> '$.partitions')::VARCHAR
    FROM offset_snapshots
)

SELECT source_table, member.key AS field_name, count(*) AS images, count(*) / any_value(table_images) AS fill_share,
       count(DISTINCT member.value ->> '$') AS distinct_values,
       min(iceberg_written_at) AS first_written_at, max(iceberg_written_at) AS last_written_at,
       member.key IN (
           'id', 'first_name', 'last_name', 'email', 'status', 'credit_limit', 'city', 'country', 'source_system',
           'payload_padding', 'phone_number', 'middle_name', 'date_of_birth', 'loyalty_tier', 'account_number',
           'postal_code', 'state', 'street_address', 'company', 'department', 'job_title', 'preferred_language',
           'marketing_opt_in', 'risk_score', 'last_login_ts_ms', 'updated_by', 'segment', 'tax_id',
           'external_reference', 'notes'
       ) AS in_base_schema
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_table) AS table_images
    FROM unique_changes
    WHERE after_image IS NOT NULL
), json_each(after_image) member
WHERE member.type != 'NULL'
GROUP BY source_table, member.key

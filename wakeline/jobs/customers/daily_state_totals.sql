WITH happened AS (
    SELECT *
    FROM (SELECT DISTINCT timezone('UTC', iceberg_written_at)::DATE AS state_date FROM landed_changes)
    JOIN effective_changes ON event_date <= state_date
), states AS (
    SELECT *
    FROM (
        SELECT *, true AS in_hindsight FROM happened
        UNION ALL
        SELECT *, false FROM happened WHERE write_date <= state_date
    )
    QUALIFY source_rank = max(source_rank) OVER (PARTITION BY state_date, customer_id, in_hindsight) AND NOT is_delete
)
SELECT state_date, status,
       count(*) FILTER (WHERE in_hindsight) AS customers,
       coalesce(sum(credit_limit) FILTER (WHERE in_hindsight), 0) AS credit_total,
       count(*) FILTER (WHERE NOT in_hindsight) AS known_customers
FROM states
GROUP BY ALL

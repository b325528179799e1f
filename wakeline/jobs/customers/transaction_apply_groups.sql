-- Numbers the transactions in leader order, and spreads each number along the links while it lowers some label.
WITH RECURSIVE touches AS (
    SELECT write_date, transaction_id, source_commit_scn, customer_id,
           dense_rank() OVER (ORDER BY write_date, source_commit_scn, transaction_id) AS id
    FROM unique_changes
    WHERE transaction_id IS NOT NULL AND source_commit_scn IS NOT NULL AND customer_id IS NOT NULL
), transactions AS (
    SELECT DISTINCT * EXCLUDE (customer_id) FROM touches
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY write_date, customer_id) AS other FROM touches
), links AS (
    SELECT id, other FROM spokes UNION SELECT other, id FROM spokes
), reached AS (
    SELECT id, id AS label FROM transactions ANTI JOIN (FROM links WHERE other < id) USING (id)
    UNION
    SELECT other, label FROM reached JOIN links USING (id) WHERE label < other
)
SELECT own.write_date, own.transaction_id, own.source_commit_scn,
       leader.source_commit_scn AS leader_commit_scn, leader.transaction_id AS leader_transaction_id,
       count(*) OVER (PARTITION BY leader.id) AS group_size
FROM (SELECT id, min(label) AS label FROM reached GROUP BY id) labels
JOIN transactions own ON own.id = labels.id
JOIN transactions leader ON leader.id = labels.label

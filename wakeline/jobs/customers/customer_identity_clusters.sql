-- Spreads each id along the links for as long as it lowers some label.
WITH RECURSIVE images AS (
    SELECT * FROM (
        SELECT unnest([before_id, after_id]) AS id, unnest([before_image, after_image]) AS image FROM landed_images
    )
    WHERE id IS NOT NULL
), contacts AS (
    SELECT DISTINCT id, kind,
           CASE kind
               WHEN 'email'
               THEN translate(trim(image ->> kind, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               ELSE image ->> kind
           END AS contact
    FROM (SELECT *, unnest(['email', 'tax_id']) AS kind FROM images)
    WHERE json_type(image -> kind) = 'VARCHAR' AND regexp_matches(image ->> kind, '\S')
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY kind, contact) AS other FROM contacts
), links AS (
    SELECT id, other FROM spokes UNION SELECT other, id FROM spokes
), reached AS (
    SELECT DISTINCT id, id AS label FROM images ANTI JOIN (FROM links WHERE other < id) USING (id)
    UNION
    SELECT other, label FROM reached JOIN links USING (id) WHERE label < other
)
SELECT id AS customer_id, min(label) AS cluster_id, count(*) OVER (PARTITION BY min(label)) AS cluster_size
FROM reached
GROUP BY id

-- Merchant ids grouped by chains of shared names.
WITH RECURSIVE names AS (
    SELECT DISTINCT merchant_id, trim(regexp_replace(
        translate(merchant, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n]+', ' ', 'g'
    ), ' ') AS name
    FROM (SELECT merchant_id, merchant FROM merchants UNION SELECT merchant_id, merchant FROM merchant_snapshots)
), holders AS (
    SELECT merchant_id, min(merchant_id) OVER (PARTITION BY name) AS other FROM names WHERE name <> ''
), links AS (
    SELECT merchant_id, other FROM holders UNION SELECT other, merchant_id FROM holders
), reached AS (
    SELECT merchant_id, merchant_id AS origin FROM names
    UNION
    SELECT other, origin FROM reached JOIN links USING (merchant_id) WHERE origin < other
), members AS (
    SELECT merchant_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members

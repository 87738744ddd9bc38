-- The unbroken runs of a name in each merchant's snapshots.
WITH marked AS (
    SELECT *, merchant IS DISTINCT FROM lag(merchant) OVER (PARTITION BY merchant_id ORDER BY taken_at) AS is_renamed
    FROM (SELECT DISTINCT * FROM merchant_snapshots)
), numbered AS (
    SELECT *, sum(is_renamed::INT) OVER (PARTITION BY merchant_id ORDER BY taken_at) AS run FROM marked
), runs AS (
    SELECT merchant_id, merchant, run, min(taken_at) AS valid_from, count(*) AS snapshot_count
    FROM numbered
    GROUP BY ALL
)
SELECT merchant_id, merchant, valid_from,
       lead(valid_from) OVER (PARTITION BY merchant_id ORDER BY valid_from) AS valid_to, snapshot_count
FROM runs

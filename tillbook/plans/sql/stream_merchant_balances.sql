-- Each merchant's latest usable snapshot, plus what the two feeds have changed since.
WITH merchant_ids AS (
    SELECT merchant_id FROM merchant_snapshots
    UNION SELECT merchant_id FROM payment_changes
    UNION SELECT merchant_id FROM adjustment_feed
), openings AS (
    SELECT merchant_id, max(taken_at) AS snapshot_at, arg_max(balance, taken_at)::DECIMAL(18, 4) AS opening
    FROM merchant_snapshots
    WHERE regexp_full_match(balance, '-?[0-9]{1,14}(\.[0-9]{1,4})?')
    GROUP BY ALL
), versions AS (
    SELECT *, CASE WHEN status = 'PAID' AND method = 'PIX' THEN amount
                   WHEN status = 'PAID' AND method IN ('PIXOUT', 'FEE') THEN -amount END AS worth,
           min(changed_at) OVER (PARTITION BY payment_id ORDER BY version DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS superseded_at
    FROM (SELECT DISTINCT * FROM payment_changes)
), paid AS (
    SELECT merchant_id, coalesce(sum(worth) FILTER (superseded_at IS NULL), 0) - coalesce(
               sum(worth) FILTER (changed_at <= snapshot_at AND coalesce(superseded_at > snapshot_at, true)), 0) AS net
    FROM versions LEFT JOIN openings USING (merchant_id)
    GROUP BY ALL
), adjusted AS (
    SELECT merchant_id, sum(amount) AS net
    FROM (SELECT DISTINCT * FROM adjustment_feed) LEFT JOIN openings USING (merchant_id)
    WHERE created_at IS NOT NULL AND coalesce(created_at > snapshot_at, true)
    GROUP BY ALL
)
SELECT merchant_id, snapshot_at, coalesce(opening, 0)::DECIMAL(18, 4) AS opening_balance,
       coalesce(paid.net, 0)::DECIMAL(28, 2) AS payment_net, coalesce(adjusted.net, 0)::DECIMAL(28, 2) AS adjustment_net,
       (opening_balance + payment_net + adjustment_net)::DECIMAL(28, 4) AS balance
FROM merchant_ids LEFT JOIN openings USING (merchant_id) LEFT JOIN paid USING (merchant_id)
LEFT JOIN adjusted USING (merchant_id)
WHERE merchant_id IS NOT NULL

-- Changes between readable nightly balances against the entries booked in between.
WITH nights AS (
    SELECT DISTINCT merchant_id, taken_at,
           if(regexp_full_match(balance, '-?[0-9]{1,14}(\.[0-9]{1,4})?'), balance, NULL)::DECIMAL(18, 4) AS balance
    FROM merchant_snapshots
), pairs AS (
    SELECT merchant_id, lag(taken_at) OVER by_night AS from_at, taken_at AS to_at,
           (balance::DECIMAL(28, 4) - lag(balance) OVER by_night)::DECIMAL(28, 4) AS balance_change
    FROM nights
    WHERE balance IS NOT NULL
    WINDOW by_night AS (PARTITION BY merchant_id ORDER BY taken_at)
), entries AS (
    SELECT * FROM (
        SELECT 'payment' AS source, payment_id AS entry_id, merchant_id, method, amount,
               coalesce(finalized_at, created_at) AS booked_at, if(method = 'PIX', amount, -amount) AS signed_amount
        FROM payments
        WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT', 'FEE')
        UNION ALL
        SELECT 'adjustment', adjustment_id, merchant_id, NULL, amount, created_at, amount FROM adjustments
    )
    WHERE merchant_id IS NOT NULL AND amount IS NOT NULL AND booked_at IS NOT NULL
), explained AS (
    SELECT pairs.*, coalesce(sum(signed_amount), 0)::DECIMAL(28, 2) AS net_flow
    FROM pairs
    LEFT JOIN entries ON entries.merchant_id = pairs.merchant_id AND booked_at > from_at AND booked_at <= to_at
    WHERE from_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (balance_change - net_flow)::DECIMAL(28, 4) AS difference, abs(difference) >= 0.01 AS is_break
FROM explained

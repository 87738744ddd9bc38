-- Withdrawals that left a merchant's balance below zero, the balances being worked back from the current one.
WITH entries AS (
    SELECT * FROM (
        SELECT 'payment' AS source, payment_id AS entry_id, merchant_id, method, amount,
               coalesce(finalized_at, created_at) AS booked_at, if(method = 'PIX', amount, -amount) AS signed_amount
        FROM payments
        WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT', 'FEE')
        UNION ALL
        SELECT 'adjustment', adjustment_id, merchant_id, NULL, amount, created_at, amount FROM adjustments
    )
    WHERE merchant_id IS NOT NULL AND amount IS NOT NULL AND booked_at IS NOT NULL
), balances AS (
    SELECT *, coalesce(balance, 0) + signed_amount::DECIMAL(28, 4) - sum(signed_amount) OVER from_then_on AS remaining
    FROM entries JOIN merchants USING (merchant_id)
    WINDOW from_then_on AS (PARTITION BY merchant_id ORDER BY booked_at DESC, source DESC, entry_id DESC)
)
SELECT merchant_id, merchant, count(*) AS overdraft_count,
       sum(least(amount, -remaining))::DECIMAL(28, 4) AS uncovered_amount,
       min(remaining)::DECIMAL(28, 4) AS lowest_balance, min(booked_at) AS first_at, max(booked_at) AS last_at
FROM balances
WHERE method = 'PIXOUT' AND amount > 0 AND remaining < 0
GROUP BY ALL

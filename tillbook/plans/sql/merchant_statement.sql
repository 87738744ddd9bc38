-- Every account entry with its running total.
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
)
SELECT source, entry_id, merchant_id, booked_at, signed_amount,
       (sum(signed_amount) OVER so_far)::DECIMAL(28, 2) AS running_net
FROM entries
WINDOW so_far AS (PARTITION BY merchant_id ORDER BY booked_at, source, entry_id)

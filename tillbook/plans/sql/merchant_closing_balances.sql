-- Daily flows, and closing balances worked back from the current balance.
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
), days AS (
    SELECT merchant_id, timezone('America/Sao_Paulo', booked_at)::DATE AS day,
           sum(if(method = 'PIX', amount, 0))::DECIMAL(28, 2) AS paid_in,
           sum(if(method = 'PIXOUT', amount, 0))::DECIMAL(28, 2) AS withdrawn,
           sum(if(method = 'FEE', amount, 0))::DECIMAL(28, 2) AS fees,
           sum(if(source = 'adjustment', amount, 0))::DECIMAL(28, 2) AS adjusted,
           sum(signed_amount)::DECIMAL(28, 2) AS net_flow
    FROM entries
    GROUP BY ALL
)
SELECT days.*, (coalesce(balance, 0) + net_flow - sum(net_flow) OVER from_then_on)::DECIMAL(28, 4) AS closing_balance
FROM days JOIN merchants USING (merchant_id)
WINDOW from_then_on AS (PARTITION BY merchant_id ORDER BY day DESC)

-- Daily net flows from the newest version of each payment and from each adjustment once.
WITH newest AS (
    SELECT * FROM payment_changes QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY version DESC) = 1
), adjusted AS (
    SELECT DISTINCT * FROM adjustment_feed
), entries AS (
    SELECT * FROM (
        SELECT 'payment' AS source, payment_id AS entry_id, merchant_id, method, amount,
               coalesce(finalized_at, created_at) AS booked_at, if(method = 'PIX', amount, -amount) AS signed_amount
        FROM newest
        WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT', 'FEE')
        UNION ALL
        SELECT 'adjustment', adjustment_id, merchant_id, NULL, amount, created_at, amount FROM adjusted
    )
    WHERE merchant_id IS NOT NULL AND amount IS NOT NULL AND booked_at IS NOT NULL
)
SELECT merchant_id, timezone('America/Sao_Paulo', booked_at)::DATE AS day, count(*) AS entry_count,
       sum(if(source = 'payment', signed_amount, 0))::DECIMAL(28, 2) AS payment_net,
       sum(if(source = 'adjustment', signed_amount, 0))::DECIMAL(28, 2) AS adjustment_net,
       sum(signed_amount)::DECIMAL(28, 2) AS net_flow
FROM entries
GROUP BY ALL

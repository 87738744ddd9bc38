-- Payments within 60 seconds of a like one.
SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id, merchant_id, amount,
       (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) / 1e6 AS gap_seconds
FROM payments
WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT')
  AND merchant_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL
WINDOW alike AS (PARTITION BY merchant_id, method, provider, amount ORDER BY created_at, payment_id)
QUALIFY gap_seconds <= 60

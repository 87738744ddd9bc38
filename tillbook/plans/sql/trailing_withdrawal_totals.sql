-- The merchant's trailing totals at every withdrawal.
SELECT payment_id, merchant_id, finalized_at,
       (sum(coalesce(amount, 0)) OVER (in_time RANGE INTERVAL 1 HOUR PRECEDING))::DECIMAL(28, 2) AS withdrawn_1h,
       (sum(coalesce(amount, 0)) OVER (in_time RANGE INTERVAL 12 HOUR PRECEDING))::DECIMAL(28, 2) AS withdrawn_12h,
       (sum(coalesce(amount, 0)) OVER (in_time RANGE INTERVAL 24 HOUR PRECEDING))::DECIMAL(28, 2) AS withdrawn_24h
FROM payments
WHERE status = 'PAID' AND method = 'PIXOUT' AND merchant_id IS NOT NULL AND finalized_at IS NOT NULL
WINDOW in_time AS (PARTITION BY merchant_id ORDER BY finalized_at)

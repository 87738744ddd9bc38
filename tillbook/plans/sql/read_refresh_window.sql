-- The source rows that one refresh of the daily reports needs.
WITH clock AS (
    SELECT TIMESTAMPTZ '2024-01-30 23:45:30+00' AS now, TIMESTAMPTZ '2024-01-30 03:00:00+00' AS day_start,
           TIMESTAMPTZ '2024-01-01 03:00:00+00' AS month_start
), fetched AS (
    SELECT 'payments' AS table_name, payment_id AS row_id, amount::DECIMAL(28, 4) AS amount FROM payments, clock
    WHERE created_at BETWEEN day_start AND now OR status = 'PAID' AND (
        method = 'FEE' AND created_at BETWEEN month_start AND now
        OR method IN ('PIX', 'PIXOUT') AND created_at BETWEEN now - INTERVAL 1 HOUR AND now
        OR method = 'PIXOUT' AND finalized_at BETWEEN now - INTERVAL 720 HOUR AND now
    )
    UNION ALL
    SELECT 'adjustments', adjustment_id, amount FROM adjustments, clock WHERE created_at BETWEEN day_start AND now
    UNION ALL
    SELECT 'merchants', merchant_id, balance FROM merchants
    UNION ALL
    SELECT 'bank_balances', snapshot_id, balance FROM bank_balances, clock
    WHERE account IN ('bank_a', 'bank_b') AND observed_at <= now
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY observed_at DESC, snapshot_id DESC) = 1
)
SELECT * FROM fetched

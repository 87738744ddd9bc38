WITH accounts (method, debit, credit) AS (
    VALUES ('PIX', 'bank', 'merchant'), ('PIXOUT', 'merchant', 'bank'), ('FEE', 'merchant', 'revenue')
), effective AS (
    SELECT DISTINCT payment_id, version, received_at,
           CASE WHEN status = 'PAID' AND debit IS NOT NULL AND merchant_id IS NOT NULL AND amount IS NOT NULL
                THEN struct_pack(debit, credit, merchant_id, provider, amount) END AS booking
    FROM payment_changes AS own LEFT JOIN accounts USING (method)
    WHERE NOT EXISTS (
        SELECT 1 FROM payment_changes AS higher
        WHERE higher.payment_id = own.payment_id AND higher.version > own.version
          AND higher.received_at <= own.received_at
    )
), changed AS (
    SELECT *, lag(booking) OVER (PARTITION BY payment_id ORDER BY version) AS replaced
    FROM effective
    QUALIFY booking IS DISTINCT FROM replaced
)
SELECT 'payment' AS source, payment_id AS entry_id, version, 'posting' AS kind, received_at AS posted_at,
       booking.debit AS debit_account, booking.credit AS credit_account,
       booking.merchant_id, booking.provider, booking.amount
FROM changed
WHERE booking IS NOT NULL
UNION ALL
SELECT 'payment', payment_id, version, 'reversal', received_at,
       replaced.credit, replaced.debit, replaced.merchant_id, replaced.provider, replaced.amount
FROM changed
WHERE replaced IS NOT NULL
UNION ALL
SELECT DISTINCT 'adjustment', adjustment_id, 1, 'posting', received_at,
       'adjustments', 'merchant', merchant_id, NULL, amount
FROM adjustment_feed
WHERE merchant_id IS NOT NULL AND amount IS NOT NULL

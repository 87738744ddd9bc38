-- Credits and debits as stretches of each merchant's money, and where they overlap.
WITH entries AS (
    SELECT * FROM (
        SELECT 'payment' AS source, payment_id AS id, merchant_id, coalesce(finalized_at, created_at) AS booked_at,
               if(method = 'PIX', amount, -amount) AS amount
        FROM payments
        WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT', 'FEE')
        UNION ALL
        SELECT 'adjustment', adjustment_id, merchant_id, created_at, amount FROM adjustments
    )
    WHERE merchant_id IS NOT NULL AND amount <> 0 AND booked_at IS NOT NULL
), spans AS (
    SELECT *, sum(abs(amount)) OVER (PARTITION BY merchant_id, amount > 0 ORDER BY booked_at, source, id) AS until
    FROM entries
), shared AS (
    SELECT c.merchant_id, c.source AS credit_source, c.id AS credit_id, d.source AS debit_source, d.id AS debit_id,
           (least(c.until, d.until) - greatest(c.until - c.amount, d.until + d.amount))::DECIMAL(18, 2) AS amount,
           (epoch_us(d.booked_at) - epoch_us(c.booked_at)) / 1e6 AS held_seconds
    FROM spans c JOIN spans d ON c.merchant_id = d.merchant_id AND c.amount > 0 AND d.amount < 0
    WHERE c.until - c.amount < d.until AND d.until + d.amount < c.until
), used AS (
    SELECT source, id, sum(amount) AS used
    FROM (SELECT credit_source AS source, credit_id AS id, amount FROM shared
          UNION ALL SELECT debit_source, debit_id, amount FROM shared)
    GROUP BY ALL
)
SELECT * FROM shared
UNION ALL
SELECT merchant_id, if(amount > 0, source, NULL), if(amount > 0, id, NULL), if(amount < 0, source, NULL),
       if(amount < 0, id, NULL), (abs(amount) - coalesce(used, 0))::DECIMAL(18, 2), NULL
FROM entries LEFT JOIN used USING (source, id)
WHERE abs(amount) > coalesce(used, 0)

-- Today's payment log, today's adjustment log and the balance report, one below the other.
WITH paid AS (
    SELECT timezone('America/Sao_Paulo', created_at)::DATE AS day, merchant, provider, method,
           count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS volume
    FROM payments JOIN merchants USING (merchant_id)
    WHERE status = 'PAID'
      AND created_at BETWEEN TIMESTAMPTZ '2024-01-30 03:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
), totals AS (
    SELECT merchant_id, description, strftime(timezone('America/Sao_Paulo', created_at), '%Y-%m-%d %H:%M') AS minute,
           sum(amount)::DECIMAL(28, 2) AS total_amount, max(created_at) AS last_created_at
    FROM adjustments
    WHERE created_at BETWEEN TIMESTAMPTZ '2024-01-30 03:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
), lines AS (
    SELECT DISTINCT merchant, description, total_amount, minute, last_created_at
    FROM totals LEFT JOIN merchants USING (merchant_id)
), earliest AS (
    SELECT * FROM lines
    ORDER BY last_created_at, merchant NULLS LAST, description NULLS LAST, total_amount NULLS LAST
    LIMIT 100
), reports AS (
    SELECT 'payments' AS report, day::VARCHAR AS period, merchant, provider, method, txn_count, volume AS amount
    FROM paid
    UNION ALL BY NAME
    SELECT DISTINCT 'adjustments' AS report, minute AS period, merchant, description, total_amount AS amount
    FROM earliest
    UNION ALL BY NAME
    SELECT 'balances' AS report, merchant_id, merchant, round_even(coalesce(balance, 0), 2) AS amount
    FROM merchants
)
SELECT report, period, merchant_id, merchant, provider, method, description, txn_count,
       amount::DECIMAL(28, 2) AS amount
FROM reports

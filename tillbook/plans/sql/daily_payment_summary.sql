-- Today's block of the payment log.
SELECT timezone('America/Sao_Paulo', created_at)::DATE AS day, merchant, provider, method,
       count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS volume
FROM payments JOIN merchants USING (merchant_id)
WHERE status = 'PAID'
  AND created_at BETWEEN TIMESTAMPTZ '2024-01-30 03:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
GROUP BY ALL

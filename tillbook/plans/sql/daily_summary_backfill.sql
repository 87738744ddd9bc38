-- The payment log of all days.
SELECT timezone('America/Sao_Paulo', created_at)::DATE AS day, merchant, provider, method,
       count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS volume
FROM payments JOIN merchants USING (merchant_id)
WHERE status = 'PAID'
  AND created_at IS NOT NULL
GROUP BY ALL

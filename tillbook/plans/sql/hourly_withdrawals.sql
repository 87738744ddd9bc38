-- Withdrawals per merchant and local hour of the last 30 days.
SELECT merchant_id, merchant, date_trunc('hour', timezone('America/Sao_Paulo', finalized_at)) AS hour, method,
       count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS volume
FROM payments JOIN merchants USING (merchant_id)
WHERE status = 'PAID' AND method = 'PIXOUT'
  AND finalized_at BETWEEN TIMESTAMPTZ '2023-12-31 23:45:30+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
GROUP BY ALL
ORDER BY merchant_id, hour

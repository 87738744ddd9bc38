-- Today's paid fees.
SELECT merchant_id, merchant, sum(amount)::DECIMAL(28, 2) AS fee_revenue_day
FROM payments JOIN merchants USING (merchant_id)
WHERE status = 'PAID' AND method = 'FEE'
  AND created_at BETWEEN TIMESTAMPTZ '2024-01-30 03:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
GROUP BY ALL
ORDER BY fee_revenue_day DESC NULLS FIRST, merchant_id

-- Paid deposits and withdrawals per active minute of the last hour.
SELECT merchant_id, merchant, count(*) / count(DISTINCT epoch_us(created_at) // 60000000) AS avg_pix_per_minute
FROM payments JOIN merchants USING (merchant_id)
WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT')
  AND created_at BETWEEN TIMESTAMPTZ '2024-01-30 22:45:30+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
GROUP BY ALL
ORDER BY avg_pix_per_minute DESC NULLS FIRST, merchant_id

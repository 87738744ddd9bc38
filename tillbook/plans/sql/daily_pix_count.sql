-- The number of today's paid deposits and withdrawals.
SELECT merchant_id, merchant, count(*) AS pix_count_day
FROM payments JOIN merchants USING (merchant_id)
WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT')
  AND created_at BETWEEN TIMESTAMPTZ '2024-01-30 03:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
GROUP BY ALL
ORDER BY pix_count_day DESC NULLS FIRST, merchant_id

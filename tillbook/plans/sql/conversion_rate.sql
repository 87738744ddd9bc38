-- The paid fraction of today's payments.
SELECT merchant_id, merchant, count(*) FILTER (status = 'PAID') / count(*) AS conversion_rate
FROM payments JOIN merchants USING (merchant_id)
WHERE created_at BETWEEN TIMESTAMPTZ '2024-01-30 03:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
GROUP BY ALL
ORDER BY conversion_rate DESC NULLS FIRST, merchant_id

-- Withdrawn volume in the last 1, 12 and 24 hours.
SELECT merchant_id, merchant,
       (sum(coalesce(amount, 0)) FILTER (finalized_at >= TIMESTAMPTZ '2024-01-30 22:45:30+00'))
           ::DECIMAL(28, 2) AS withdrawn_1h,
       (sum(coalesce(amount, 0)) FILTER (finalized_at >= TIMESTAMPTZ '2024-01-30 11:45:30+00'))
           ::DECIMAL(28, 2) AS withdrawn_12h,
       (sum(coalesce(amount, 0)) FILTER (finalized_at >= TIMESTAMPTZ '2024-01-29 23:45:30+00'))
           ::DECIMAL(28, 2) AS withdrawn_24h
FROM payments JOIN merchants USING (merchant_id)
WHERE status = 'PAID' AND method = 'PIXOUT'
  AND finalized_at BETWEEN TIMESTAMPTZ '2024-01-29 23:45:30+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
GROUP BY ALL

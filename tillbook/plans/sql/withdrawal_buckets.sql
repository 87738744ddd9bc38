-- Withdrawals per merchant and local hour, half-day and day of the last 30 days.
WITH buckets AS (
    SELECT merchant_id, grain, hours,
           time_bucket(to_hours(hours), timezone('America/Sao_Paulo', finalized_at)) AS bucket_start,
           count(*) AS txn_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS volume
    FROM (SELECT *, unnest(['1h', '12h', '1d']) AS grain, unnest([1, 12, 24]) AS hours FROM payments)
    WHERE status = 'PAID' AND method = 'PIXOUT'
      AND finalized_at BETWEEN TIMESTAMPTZ '2023-12-31 23:45:30+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
)
SELECT merchant_id, merchant, grain, bucket_start, txn_count, volume
FROM buckets JOIN merchants USING (merchant_id)

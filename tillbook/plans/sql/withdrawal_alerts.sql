-- Trailing withdrawals as z-scores against the baseline of the same grain.
WITH buckets AS (
    SELECT merchant_id, grain, hours,
           time_bucket(to_hours(hours), timezone('America/Sao_Paulo', finalized_at)) AS bucket_start,
           count(*) AS txn_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS volume
    FROM (SELECT *, unnest(['1h', '12h', '1d']) AS grain, unnest([1, 12, 24]) AS hours FROM payments)
    WHERE status = 'PAID' AND method = 'PIXOUT'
      AND finalized_at BETWEEN TIMESTAMPTZ '2023-12-31 23:45:30+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
), baselines AS (
    SELECT merchant_id, grain, hours, avg(volume) AS mean_volume, stddev_samp(volume) AS std_volume
    FROM buckets SEMI JOIN merchants USING (merchant_id)
    GROUP BY ALL
), recent AS (
    SELECT merchant_id, grain, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS withdrawn, mean_volume, std_volume
    FROM baselines JOIN payments USING (merchant_id)
    WHERE status = 'PAID' AND method = 'PIXOUT'
      AND finalized_at >= TIMESTAMPTZ '2024-01-30 23:45:30+00' - to_hours(hours)
      AND finalized_at <= TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
)
SELECT *, (withdrawn - mean_volume) / nullif(std_volume, 0) AS z_score, coalesce(z_score > 3, false) AS is_alert
FROM recent

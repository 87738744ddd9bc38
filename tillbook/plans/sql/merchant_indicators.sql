-- The indicator table as a chain of joins over one statement per measure.
WITH today AS (
    SELECT * FROM payments
    WHERE created_at BETWEEN TIMESTAMPTZ '2024-01-30 03:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
), day_fees AS (
    SELECT merchant_id, sum(amount) AS amount FROM today WHERE status = 'PAID' AND method = 'FEE' GROUP BY ALL
), minutes AS (
    SELECT merchant_id, epoch_us(created_at) // 60000000 AS minute, count(*) AS n
    FROM payments
    WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT')
      AND created_at BETWEEN TIMESTAMPTZ '2024-01-30 22:45:30+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
), throughput AS (
    SELECT merchant_id, avg(n) AS rate FROM minutes GROUP BY ALL
), transfers AS (
    SELECT merchant_id, count(*) AS n FROM today WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT') GROUP BY ALL
), earning AS (
    SELECT merchant_id, coalesce(amount, 0)::DECIMAL(28, 2) AS fee_revenue_day,
           coalesce(rate, 0) AS avg_pix_per_minute, coalesce(n, 0) AS pix_count_day
    FROM day_fees LEFT JOIN throughput USING (merchant_id) LEFT JOIN transfers USING (merchant_id)
), month_fees AS (
    SELECT merchant_id, sum(amount)::DECIMAL(28, 2) AS fee_revenue_month
    FROM payments
    WHERE status = 'PAID' AND method = 'FEE'
      AND created_at BETWEEN TIMESTAMPTZ '2024-01-01 03:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
), rates AS (
    SELECT merchant_id, count(*) FILTER (status = 'PAID') / count(*) AS conversion_rate,
           count(*) FILTER (status = 'FAIL') / count(*) AS failure_rate
    FROM today
    GROUP BY ALL
), buckets AS (
    SELECT merchant_id, grain, hours,
           time_bucket(to_hours(hours), timezone('America/Sao_Paulo', finalized_at)) AS bucket_start,
           count(*) AS txn_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS volume
    FROM (SELECT *, unnest(['1h', '12h', '1d']) AS grain, unnest([1, 12, 24]) AS hours FROM payments)
    WHERE status = 'PAID' AND method = 'PIXOUT'
      AND finalized_at BETWEEN TIMESTAMPTZ '2023-12-31 23:45:30+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
), baselines AS (
    SELECT merchant_id,
           avg(volume) FILTER (grain = '1h') AS mean_1h_volume,
           stddev_samp(volume) FILTER (grain = '1h') AS std_1h_volume,
           avg(txn_count) FILTER (grain = '1h') AS mean_1h_count,
           stddev_samp(txn_count) FILTER (grain = '1h') AS std_1h_count,
           avg(volume) FILTER (grain = '12h') AS mean_12h_volume,
           stddev_samp(volume) FILTER (grain = '12h') AS std_12h_volume,
           avg(txn_count) FILTER (grain = '12h') AS mean_12h_count,
           stddev_samp(txn_count) FILTER (grain = '12h') AS std_12h_count,
           avg(volume) FILTER (grain = '1d') AS mean_1d_volume,
           stddev_samp(volume) FILTER (grain = '1d') AS std_1d_volume,
           avg(txn_count) FILTER (grain = '1d') AS mean_1d_count,
           stddev_samp(txn_count) FILTER (grain = '1d') AS std_1d_count
    FROM buckets
    GROUP BY ALL
), recent AS (
    SELECT merchant_id,
           (sum(coalesce(amount, 0)) FILTER (finalized_at >= TIMESTAMPTZ '2024-01-30 22:45:30+00'))
               ::DECIMAL(28, 2) AS withdrawn_1h,
           (sum(coalesce(amount, 0)) FILTER (finalized_at >= TIMESTAMPTZ '2024-01-30 11:45:30+00'))
               ::DECIMAL(28, 2) AS withdrawn_12h,
           (sum(coalesce(amount, 0)) FILTER (finalized_at >= TIMESTAMPTZ '2024-01-29 23:45:30+00'))
               ::DECIMAL(28, 2) AS withdrawn_24h
    FROM payments
    WHERE status = 'PAID' AND method = 'PIXOUT' AND finalized_at <= TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
), figures AS (
    SELECT * FROM earning FULL JOIN month_fees USING (merchant_id) FULL JOIN rates USING (merchant_id)
)
SELECT * EXCLUDE (balance)
FROM merchants
JOIN figures USING (merchant_id)
LEFT JOIN baselines USING (merchant_id)
LEFT JOIN recent USING (merchant_id)
ORDER BY merchant_id

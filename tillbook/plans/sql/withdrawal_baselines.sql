-- Mean and deviation of each merchant's non-empty withdrawal buckets.
WITH buckets AS (
    SELECT merchant_id, grain, hours,
           time_bucket(to_hours(hours), timezone('America/Sao_Paulo', finalized_at)) AS bucket_start,
           count(*) AS txn_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS volume
    FROM (SELECT *, unnest(['1h', '12h', '1d']) AS grain, unnest([1, 12, 24]) AS hours FROM payments)
    WHERE status = 'PAID' AND method = 'PIXOUT'
      AND finalized_at BETWEEN TIMESTAMPTZ '2023-12-31 23:45:30+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
)
SELECT merchant_id, merchant,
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
FROM buckets JOIN merchants USING (merchant_id)
GROUP BY ALL

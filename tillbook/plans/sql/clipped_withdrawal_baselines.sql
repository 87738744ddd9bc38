-- Hourly baselines after removing outliers again and again.
WITH RECURSIVE hours AS (
    SELECT merchant_id, time_bucket(INTERVAL 1 HOUR, finalized_at, 'UTC') AS hour_start,
           count(*) AS txn_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS volume
    FROM payments
    WHERE status = 'PAID' AND method = 'PIXOUT' AND merchant_id IS NOT NULL
      AND finalized_at BETWEEN TIMESTAMPTZ '2023-12-31 23:45:30+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
), passes AS (
    SELECT merchant_id, count(*) AS hour_count, list(volume::DOUBLE) AS kept, 0 AS rounds FROM hours GROUP BY ALL
    UNION ALL
    SELECT merchant_id, hour_count, inliers, rounds + 1
    FROM (
        SELECT *, list_filter(kept, lambda value: abs(value - center) <= 3 * spread) AS inliers
        FROM (SELECT *, list_avg(kept) AS center, list_stddev_samp(kept) AS spread FROM passes)
        WHERE spread > 0
    )
    WHERE len(inliers) < len(kept)
)
SELECT merchant_id, hour_count, len(kept) AS kept_count, rounds,
       list_avg(kept) AS mean_volume, list_stddev_samp(kept) AS std_volume
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY merchant_id)

-- Every withdrawal hour against the merchant's active hours of the 30 days before.
WITH hours AS (
    SELECT merchant_id, time_bucket(INTERVAL 1 HOUR, finalized_at, 'UTC') AS hour_start,
           count(*) AS txn_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS volume
    FROM payments
    WHERE status = 'PAID' AND method = 'PIXOUT' AND merchant_id IS NOT NULL
      AND finalized_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT this.merchant_id, this.hour_start, this.volume, count(earlier.volume) AS baseline_hours,
           avg(earlier.volume) AS mean_volume, stddev_samp(earlier.volume) AS std_volume
    FROM hours AS this
    LEFT JOIN hours AS earlier
      ON earlier.merchant_id = this.merchant_id
     AND earlier.hour_start BETWEEN this.hour_start - INTERVAL 720 HOUR AND this.hour_start - INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, (volume - mean_volume) / nullif(std_volume, 0) AS z_score, coalesce(z_score > 3, false) AS is_alert
FROM compared

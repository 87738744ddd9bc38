-- Feed hours whose volume is above the merchant's mean plus three deviations of the 30 days before the watch began.
WITH newest AS (
    SELECT * FROM payment_changes QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY version DESC) = 1
), past_hours AS (
    SELECT merchant_id, time_bucket(INTERVAL 1 HOUR, finalized_at, 'UTC') AS hour_start,
           count(*) AS txn_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS volume
    FROM payments
    WHERE status = 'PAID' AND method = 'PIXOUT' AND merchant_id IS NOT NULL
      AND finalized_at >= TIMESTAMPTZ '2023-12-23 03:00:00+00' AND finalized_at < TIMESTAMPTZ '2024-01-22 03:00:00+00'
    GROUP BY ALL
), thresholds AS (
    SELECT merchant_id, avg(volume) + 3 * stddev_samp(volume) AS threshold FROM past_hours GROUP BY ALL
), feed_hours AS (
    SELECT merchant_id, time_bucket(INTERVAL 1 HOUR, finalized_at, 'UTC') AS hour_start,
           count(*) AS txn_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS volume
    FROM newest
    WHERE status = 'PAID' AND method = 'PIXOUT' AND merchant_id IS NOT NULL
      AND finalized_at >= TIMESTAMPTZ '2024-01-22 03:00:00+00'
    GROUP BY ALL
)
SELECT * FROM feed_hours JOIN thresholds USING (merchant_id) WHERE volume > threshold

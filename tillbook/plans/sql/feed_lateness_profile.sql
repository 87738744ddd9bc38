-- Paid versions that arrive more than each allowance behind the newest one seen.
WITH lags AS (
    SELECT amount, epoch_us(max(created_at) OVER received_before) - epoch_us(created_at) AS lag
    FROM (SELECT DISTINCT * FROM payment_changes WHERE status = 'PAID' AND created_at IS NOT NULL)
    WINDOW received_before AS (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), allowances AS (
    SELECT unnest([1, 10, 60, 360, 1440, 10080]) AS allowed_minutes
)
SELECT allowed_minutes, (SELECT count(*) FROM lags) AS row_count, count(lag) AS late_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS late_volume
FROM allowances LEFT JOIN lags ON lag > allowed_minutes * 60000000::BIGINT
GROUP BY allowed_minutes

-- Runs of three or more withdrawal requests, each within 10 minutes of the one before.
WITH requests AS (
    SELECT *, created_at > lag(created_at) OVER in_time + INTERVAL 10 MINUTE AS starts_anew
    FROM (SELECT DISTINCT * FROM payment_changes)
    WHERE version = 1 AND method = 'PIXOUT' AND merchant_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY merchant_id ORDER BY created_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY merchant_id ORDER BY created_at) AS burst FROM requests
)
SELECT merchant_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS request_count,
       sum(coalesce(amount, 0))::DECIMAL(28, 2) AS requested_volume
FROM numbered
GROUP BY merchant_id, burst
HAVING request_count >= 3

-- Each merchant's greatest number of payments in less than 60 seconds.
WITH loads AS (
    SELECT merchant_id, created_at,
           count(*) OVER (PARTITION BY merchant_id ORDER BY epoch_us(created_at) RANGE 59999999 PRECEDING) AS load
    FROM payments
    WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT') AND merchant_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT merchant_id, max(load) AS peak_count, first(created_at ORDER BY load DESC, created_at) AS peak_at,
       count(*) AS txn_count
FROM loads
GROUP BY ALL

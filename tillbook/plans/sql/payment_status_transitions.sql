-- Moves between neighbouring versions of a payment.
WITH moves AS (
    SELECT method, lag(status) OVER in_order AS from_status, status AS to_status,
           version - lag(version) OVER in_order AS step,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_order)) / 1e6 AS duration
    FROM (SELECT DISTINCT * FROM payment_changes)
    WINDOW in_order AS (PARTITION BY payment_id ORDER BY version)
)
SELECT method, from_status, to_status, count(*) AS transition_count, count(*) FILTER (step > 1) AS gap_count,
       avg(duration) AS mean_seconds
FROM moves
WHERE step IS NOT NULL
GROUP BY ALL

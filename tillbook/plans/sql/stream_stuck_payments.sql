-- Pending payments without an outcome within 30 minutes.
WITH opened AS (
    SELECT DISTINCT payment_id, merchant_id, method, changed_at AS opened_at
    FROM payment_changes
    WHERE version = 1 AND status = 'PENDING'
), resolved AS (
    SELECT payment_id, min(changed_at) AS resolved_at
    FROM payment_changes
    WHERE status NOT IN ('PENDING', 'PROCESSING')
    GROUP BY ALL
)
SELECT * FROM opened LEFT JOIN resolved USING (payment_id)
WHERE opened_at + INTERVAL 30 MINUTE < coalesce(resolved_at, (SELECT max(changed_at) FROM payment_changes))

-- The feed without repeats, and without versions that were superseded before the horizon.
WITH superseding AS (
    SELECT payment_id, max(version) AS highest FROM payment_changes
    WHERE received_at < TIMESTAMPTZ '2024-01-30 03:00:00+00'
    GROUP BY ALL
)
SELECT DISTINCT payment_changes.*
FROM payment_changes LEFT JOIN superseding USING (payment_id)
WHERE received_at >= TIMESTAMPTZ '2024-01-30 03:00:00+00' OR version = highest

-- Open payments at each of 720 whole hours.
WITH checks AS (
    SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_hours(range) AS checked_at FROM range(720)
), waits AS (
    SELECT *, coalesce(finalized_at, 'infinity') AS closed_at
    FROM payments
    WHERE finalized_at IS NOT NULL OR status IN ('PENDING', 'PROCESSING')
)
SELECT provider, checked_at, count(*) AS open_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS open_amount
FROM checks JOIN waits ON created_at <= checked_at AND checked_at < closed_at
GROUP BY ALL

-- Silences of more than 24 hours.
WITH silences AS (
    SELECT account, observed_at AS gap_start,
           lead(observed_at) OVER (PARTITION BY account ORDER BY observed_at) AS gap_end
    FROM bank_balances
    WHERE account IS NOT NULL AND observed_at <= TIMESTAMPTZ '2024-01-30 23:45:30+00'
)
SELECT *, (epoch_us(coalesce(gap_end, TIMESTAMPTZ '2024-01-30 23:45:30+00')) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM silences
WHERE gap_hours > 24

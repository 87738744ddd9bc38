WITH polls AS (
    SELECT TIMESTAMPTZ '2024-01-30 23:45:30+00' - to_minutes(earlier) AS polled_at, account
    FROM (VALUES (2), (1), (0)) AS clocks (earlier), (VALUES ('bank_a'), ('bank_b')) AS accounts (account)
)
SELECT polled_at, polls.account, snapshot_id, observed_at, balance
FROM polls LEFT JOIN bank_balances ON bank_balances.account = polls.account AND observed_at <= polled_at
QUALIFY row_number() OVER (PARTITION BY polled_at, polls.account ORDER BY observed_at DESC, snapshot_id DESC) = 1

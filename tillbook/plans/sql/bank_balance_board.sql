-- The newest balances of the two main accounts as one row.
WITH latest AS (
    SELECT account, date_trunc('minute', timezone('UTC', observed_at) - INTERVAL 3 HOUR) AS observed_minute, balance
    FROM bank_balances
    WHERE account IS NOT NULL AND observed_at <= TIMESTAMPTZ '2024-01-30 23:45:30+00'
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY observed_at DESC, snapshot_id DESC) = 1
)
SELECT (SELECT observed_minute FROM latest WHERE account = 'bank_a') AS observed_minute,
       (SELECT balance FROM latest WHERE account = 'bank_a') AS bank_a,
       (SELECT balance FROM latest WHERE account = 'bank_b') AS bank_b

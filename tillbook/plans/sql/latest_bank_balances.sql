-- Each account's newest snapshot at the clock.
SELECT account, date_trunc('minute', timezone('UTC', observed_at) - INTERVAL 3 HOUR) AS observed_minute, balance
FROM bank_balances
WHERE account IS NOT NULL AND observed_at <= TIMESTAMPTZ '2024-01-30 23:45:30+00'
QUALIFY row_number() OVER (PARTITION BY account ORDER BY observed_at DESC, snapshot_id DESC) = 1

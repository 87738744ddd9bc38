-- Each account's newest snapshot.
SELECT account, date_trunc('minute', timezone('UTC', observed_at) - INTERVAL 3 HOUR) AS observed_minute, balance
FROM bank_balances
WHERE account IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account ORDER BY observed_at DESC, snapshot_id DESC) = 1

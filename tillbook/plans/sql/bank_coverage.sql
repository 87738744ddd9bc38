-- What was owed to merchants and what the accounts held, night by night.
WITH nights AS (
    SELECT DISTINCT merchant_id, taken_at,
           if(regexp_full_match(balance, '-?[0-9]{1,14}(\.[0-9]{1,4})?'), balance, NULL)::DECIMAL(18, 4) AS balance
    FROM merchant_snapshots
), readings AS (
    SELECT * FROM bank_balances
    WHERE account IS NOT NULL AND balance IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account, observed_at ORDER BY snapshot_id DESC) = 1
), spans AS (
    SELECT *, lead(observed_at, 1, 'infinity') OVER (PARTITION BY account ORDER BY observed_at) AS held_until
    FROM readings
), debts AS (
    SELECT taken_at, sum(if(balance > 0, balance, 0))::DECIMAL(28, 4) AS owed,
           count(*) - count(balance) AS unusable_count
    FROM nights
    GROUP BY ALL
), both_sides AS (
    SELECT debts.*, coalesce(sum(balance), 0)::DECIMAL(28, 2) AS held
    FROM debts LEFT JOIN spans ON observed_at <= taken_at AND taken_at < held_until
    GROUP BY ALL
)
SELECT *, held::DOUBLE / nullif(owed, 0)::DOUBLE AS coverage FROM both_sides

-- Each withdrawal against its bank's last reading and all that was withdrawn since.
WITH readings AS (
    SELECT * FROM bank_balances
    WHERE account IS NOT NULL AND balance IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account, observed_at ORDER BY snapshot_id DESC) = 1
), withdrawals AS (
    SELECT * FROM payments WHERE status = 'PAID' AND method = 'PIXOUT' AND finalized_at IS NOT NULL
), matched AS (
    SELECT payment_id, provider, finalized_at, snapshot_id, balance AS bank_balance,
           if(snapshot_id IS NULL, NULL, sum(coalesce(amount, 0)) OVER since)::DECIMAL(28, 2) AS withdrawn_since
    FROM withdrawals ASOF LEFT JOIN readings ON provider = account AND finalized_at >= observed_at
    WINDOW since AS (PARTITION BY snapshot_id ORDER BY finalized_at)
)
SELECT *, bank_balance >= withdrawn_since AS is_covered FROM matched

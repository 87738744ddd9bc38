-- Row count, null count and exact sum of every column of the four database tables.
WITH cells (table_name, column_name, value) AS (
    SELECT 'payments', 'payment_id', payment_id::DECIMAL(28, 4) FROM payments
    UNION ALL SELECT 'payments', 'merchant_id', merchant_id::DECIMAL(28, 4) FROM payments
    UNION ALL SELECT 'payments', 'status', length(status)::DECIMAL(28, 4) FROM payments
    UNION ALL SELECT 'payments', 'method', length(method)::DECIMAL(28, 4) FROM payments
    UNION ALL SELECT 'payments', 'provider', length(provider)::DECIMAL(28, 4) FROM payments
    UNION ALL SELECT 'payments', 'amount', amount::DECIMAL(28, 4) FROM payments
    UNION ALL SELECT 'payments', 'created_at', epoch_us(created_at)::DECIMAL(28, 4) FROM payments
    UNION ALL SELECT 'payments', 'finalized_at', epoch_us(finalized_at)::DECIMAL(28, 4) FROM payments
    UNION ALL SELECT 'merchants', 'merchant_id', merchant_id::DECIMAL(28, 4) FROM merchants
    UNION ALL SELECT 'merchants', 'merchant', length(merchant)::DECIMAL(28, 4) FROM merchants
    UNION ALL SELECT 'merchants', 'balance', balance::DECIMAL(28, 4) FROM merchants
    UNION ALL SELECT 'adjustments', 'adjustment_id', adjustment_id::DECIMAL(28, 4) FROM adjustments
    UNION ALL SELECT 'adjustments', 'merchant_id', merchant_id::DECIMAL(28, 4) FROM adjustments
    UNION ALL SELECT 'adjustments', 'description', length(description)::DECIMAL(28, 4) FROM adjustments
    UNION ALL SELECT 'adjustments', 'amount', amount::DECIMAL(28, 4) FROM adjustments
    UNION ALL SELECT 'adjustments', 'created_at', epoch_us(created_at)::DECIMAL(28, 4) FROM adjustments
    UNION ALL SELECT 'bank_balances', 'snapshot_id', snapshot_id::DECIMAL(28, 4) FROM bank_balances
    UNION ALL SELECT 'bank_balances', 'account', length(account)::DECIMAL(28, 4) FROM bank_balances
    UNION ALL SELECT 'bank_balances', 'balance', balance::DECIMAL(28, 4) FROM bank_balances
    UNION ALL SELECT 'bank_balances', 'observed_at', epoch_us(observed_at)::DECIMAL(28, 4) FROM bank_balances
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count, sum(value) AS total
FROM cells
GROUP BY ALL

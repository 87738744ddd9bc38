-- Rows per table that break each rule.
WITH tidied AS (
    SELECT *, translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy_status,
           translate(trim(method, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy_method
    FROM payments
), counts AS (
    SELECT 'payments' AS table_name, count(*) AS row_count,
           count(*) FILTER (merchants.merchant_id IS NULL) AS unknown_merchant,
           count(*) FILTER (amount IS NULL) AS null_amount,
           count(*) FILTER (created_at IS NULL) AS null_time,
           count(*) FILTER (amount <= 0) AS non_positive_amount,
           count(*) FILTER (status = 'PAID' AND finalized_at IS NULL) AS paid_not_finalized,
           count(*) FILTER (finalized_at < created_at) AS finalized_before_created,
           count(*) FILTER (
               status <> tidy_status AND tidy_status IN ('PAID', 'FAIL')
               OR method <> tidy_method AND tidy_method IN ('PIX', 'PIXOUT', 'FEE')
           ) AS near_miss_code
    FROM tidied LEFT JOIN merchants USING (merchant_id)
    UNION ALL BY NAME
    SELECT 'adjustments' AS table_name, count(*) AS row_count,
           count(*) FILTER (merchants.merchant_id IS NULL) AS unknown_merchant,
           count(*) FILTER (amount IS NULL) AS null_amount,
           count(*) FILTER (created_at IS NULL) AS null_time
    FROM adjustments LEFT JOIN merchants USING (merchant_id)
    UNION ALL BY NAME
    SELECT 'merchants' AS table_name, count(*) AS row_count,
           count(*) FILTER (balance IS NULL) AS null_balance,
           count(*) FILTER (alike > 1) AS shared_name
    FROM (SELECT *, count(merchant) OVER (PARTITION BY merchant) AS alike FROM merchants)
    UNION ALL BY NAME
    SELECT 'bank_balances' AS table_name, count(*) AS row_count,
           count(*) FILTER (account IS NULL OR balance IS NULL OR observed_at IS NULL) AS incomplete,
           count(*) FILTER (alike > 1 AND account IS NOT NULL AND observed_at IS NOT NULL) AS same_instant
    FROM (SELECT *, count(*) OVER (PARTITION BY account, observed_at) AS alike FROM bank_balances)
)
SELECT table_name, rule, row_count, failed_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME rule VALUE failed_count)

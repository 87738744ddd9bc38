-- Balances at full precision, 0 where missing.
SELECT merchant_id, merchant, coalesce(balance, 0) AS balance
FROM merchants
ORDER BY merchant NULLS LAST, merchant_id

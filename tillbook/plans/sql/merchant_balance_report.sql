-- Balances rounded half-even to cents, 0 where missing.
SELECT merchant, round_even(coalesce(balance, 0), 2)::DECIMAL(18, 2) AS balance, merchant_id
FROM merchants
ORDER BY merchant NULLS LAST, merchant_id

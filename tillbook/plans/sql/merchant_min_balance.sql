-- The lowest balance of each of the 1,000 lowest merchant ids.
SELECT merchant_id, min(balance) AS min_balance
FROM merchants
GROUP BY ALL
ORDER BY merchant_id
LIMIT 1000

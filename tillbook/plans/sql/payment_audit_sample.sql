-- The payments that hold the points 5,000, 15,000, 25,000 and so on of the cumulative amount.
WITH laid_out AS (
    SELECT payment_id, merchant_id, amount,
           (sum(amount) OVER (ORDER BY payment_id))::DECIMAL(28, 2) AS cumulative_amount
    FROM payments
    WHERE status = 'PAID' AND amount > 0
)
SELECT *, (((cumulative_amount + 5000) * 100)::HUGEINT // 1000000
           - ((cumulative_amount - amount + 5000) * 100)::HUGEINT // 1000000)::BIGINT AS hit_count
FROM laid_out
WHERE hit_count > 0

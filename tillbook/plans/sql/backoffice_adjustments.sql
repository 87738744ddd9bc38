-- Today's 100 earliest adjustment totals, equal-looking ones shown once.
WITH totals AS (
    SELECT merchant_id, description, strftime(timezone('America/Sao_Paulo', created_at), '%Y-%m-%d %H:%M') AS minute,
           sum(amount)::DECIMAL(28, 2) AS total_amount, max(created_at) AS last_created_at
    FROM adjustments
    WHERE created_at BETWEEN TIMESTAMPTZ '2024-01-30 03:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00'
    GROUP BY ALL
), lines AS (
    SELECT DISTINCT merchant, description, total_amount, minute, last_created_at
    FROM totals LEFT JOIN merchants USING (merchant_id)
), earliest AS (
    SELECT * FROM lines
    ORDER BY last_created_at, merchant NULLS LAST, description NULLS LAST, total_amount NULLS LAST
    LIMIT 100
)
SELECT DISTINCT merchant, description, total_amount, minute FROM earliest

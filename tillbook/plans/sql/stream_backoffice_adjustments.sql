-- Each day's 100 earliest adjustment totals in the feed, equal-looking ones shown once.
WITH totals AS (
    SELECT merchant_id, description, strftime(timezone('America/Sao_Paulo', created_at), '%Y-%m-%d %H:%M') AS minute,
           sum(amount)::DECIMAL(28, 2) AS total_amount, max(created_at) AS last_created_at
    FROM (SELECT DISTINCT * FROM adjustment_feed)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT DISTINCT merchant, description, total_amount, minute, last_created_at
    FROM totals LEFT JOIN merchants USING (merchant_id)
)
SELECT DISTINCT minute[:10]::DATE AS day, merchant, description, total_amount, minute
FROM lines
QUALIFY row_number() OVER (
    PARTITION BY minute[:10]
    ORDER BY last_created_at, merchant NULLS LAST, description NULLS LAST, total_amount NULLS LAST
) <= 100

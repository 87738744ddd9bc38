-- Each month's merchants by fee revenue.
WITH earners AS (
    SELECT strftime(timezone('America/Sao_Paulo', created_at), '%Y-%m') AS month, merchant_id, merchant,
           sum(coalesce(amount, 0))::DECIMAL(28, 2) AS fee_revenue
    FROM payments JOIN merchants USING (merchant_id)
    WHERE status = 'PAID' AND method = 'FEE' AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER highest_first AS revenue_rank,
       fee_revenue::DOUBLE / nullif(sum(fee_revenue) OVER whole, 0)::DOUBLE AS share,
       (sum(fee_revenue) OVER highest_first)::DOUBLE / nullif(sum(fee_revenue) OVER whole, 0) AS cumulative_share
FROM earners
WINDOW whole AS (PARTITION BY month), highest_first AS (PARTITION BY month ORDER BY fee_revenue DESC)

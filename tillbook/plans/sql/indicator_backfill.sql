-- End-of-day indicators for every merchant-day with a payment.
WITH days AS (
    SELECT timezone('America/Sao_Paulo', created_at)::DATE AS day, merchant_id, merchant,
           coalesce(sum(amount) FILTER (status = 'PAID' AND method = 'FEE'), 0)::DECIMAL(28, 2) AS fee_revenue_day,
           count(*) FILTER (status = 'PAID' AND method IN ('PIX', 'PIXOUT')) AS pix_count_day,
           count(*) FILTER (status = 'PAID') / count(*) AS conversion_rate,
           count(*) FILTER (status = 'FAIL') / count(*) AS failure_rate
    FROM payments JOIN merchants USING (merchant_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT day, merchant_id, merchant, fee_revenue_day,
       (sum(fee_revenue_day) OVER month_so_far)::DECIMAL(28, 2) AS fee_revenue_month,
       pix_count_day, conversion_rate, failure_rate
FROM days
WINDOW month_so_far AS (PARTITION BY merchant_id, date_trunc('month', day) ORDER BY day)

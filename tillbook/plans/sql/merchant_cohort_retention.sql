-- Weekly cohorts of merchants, with their activity and fees in each later week.
WITH paid AS (
    SELECT *, date_trunc('week', timezone('America/Sao_Paulo', created_at))::DATE AS week
    FROM payments
    WHERE status = 'PAID' AND merchant_id IS NOT NULL AND created_at IS NOT NULL
), members AS (
    SELECT merchant_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM paid
    GROUP BY merchant_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT merchant_id) AS active_merchants, count(DISTINCT merchant_id) / cohort_size AS retention,
       coalesce(sum(amount) FILTER (method = 'FEE'), 0)::DECIMAL(28, 2) AS fee_revenue
FROM paid JOIN members USING (merchant_id)
GROUP BY cohort_week, week_offset, cohort_size

-- Payments by month, provider and method, with all subtotals.
SELECT grouping(month, provider, method)::INT AS level, month, provider, method, count(*) AS txn_count,
       count(*) FILTER (status = 'PAID') AS paid_count, count(*) FILTER (status = 'FAIL') AS fail_count,
       coalesce(sum(amount) FILTER (status = 'PAID'), 0)::DECIMAL(28, 2) AS paid_volume,
       count(DISTINCT merchant_id) AS merchant_count
FROM (SELECT *, strftime(timezone('America/Sao_Paulo', created_at), '%Y-%m') AS month FROM payments)
WHERE created_at IS NOT NULL
GROUP BY CUBE (month, provider, method)
HAVING txn_count > 0

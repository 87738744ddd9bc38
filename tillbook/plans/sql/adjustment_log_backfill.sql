-- Every adjustment total of every day.
SELECT timezone('America/Sao_Paulo', created_at)::DATE AS day,
       strftime(timezone('America/Sao_Paulo', created_at), '%Y-%m-%d %H:%M') AS minute,
       merchant_id, merchant, description,
       count(*) AS entry_count, sum(amount)::DECIMAL(28, 2) AS total_amount, max(created_at) AS last_created_at
FROM adjustments LEFT JOIN merchants USING (merchant_id)
WHERE created_at IS NOT NULL
GROUP BY ALL

-- The payment log over the newest version of each payment in the feed.
WITH newest AS (
    SELECT * FROM payment_changes QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY version DESC) = 1
)
SELECT timezone('America/Sao_Paulo', created_at)::DATE AS day, merchant, provider, method,
       count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS volume
FROM newest JOIN merchants USING (merchant_id)
WHERE status = 'PAID'
  AND created_at IS NOT NULL
GROUP BY ALL

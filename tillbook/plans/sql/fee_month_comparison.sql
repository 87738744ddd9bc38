-- Fees and volume this month against the same stretch of the month before.
WITH dated AS (
    SELECT *,
           created_at BETWEEN TIMESTAMPTZ '2024-01-01 03:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:45:30+00' AS is_now,
           created_at BETWEEN TIMESTAMPTZ '2023-12-01 03:00:00+00' AND TIMESTAMPTZ '2023-12-30 23:45:30+00' AS is_then
    FROM payments
    WHERE status = 'PAID' AND method IN ('FEE', 'PIX', 'PIXOUT')
), figures AS (
    SELECT merchant_id, merchant,
           coalesce(sum(amount) FILTER (is_now AND method = 'FEE'), 0)::DECIMAL(28, 2) AS fees,
           coalesce(sum(amount) FILTER (is_then AND method = 'FEE'), 0)::DECIMAL(28, 2) AS previous_fees,
           coalesce(sum(amount) FILTER (is_now AND method <> 'FEE'), 0)::DECIMAL(28, 2) AS volume,
           coalesce(sum(amount) FILTER (is_then AND method <> 'FEE'), 0)::DECIMAL(28, 2) AS previous_volume
    FROM dated JOIN merchants USING (merchant_id)
    WHERE is_now OR is_then
    GROUP BY ALL
)
SELECT *, fees::DOUBLE / nullif(volume, 0) AS take_rate,
       previous_fees::DOUBLE / nullif(previous_volume, 0) AS previous_take_rate,
       (fees - previous_fees)::DOUBLE / nullif(previous_fees, 0) AS fee_growth
FROM figures

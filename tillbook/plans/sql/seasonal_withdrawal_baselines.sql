-- Baselines per merchant and hour of day over 30 whole days, the quiet ones filled in as 0.
WITH days AS (
    SELECT merchant_id, hour(timezone('America/Sao_Paulo', finalized_at))::INT AS hour_of_day,
           timezone('America/Sao_Paulo', finalized_at)::DATE AS day, sum(coalesce(amount, 0)) AS volume
    FROM payments
    WHERE status = 'PAID' AND method = 'PIXOUT' AND merchant_id IS NOT NULL
      AND day BETWEEN DATE '2023-12-31' AND DATE '2024-01-29'
    GROUP BY ALL
)
SELECT merchant_id, hour_of_day, count(*) AS active_days,
       list_avg(list_resize(list(volume), 30, 0)) AS mean_volume,
       list_stddev_samp(list_resize(list(volume), 30, 0)) AS std_volume
FROM days
GROUP BY ALL

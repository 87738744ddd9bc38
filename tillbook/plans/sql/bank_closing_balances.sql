-- Daily low, high, closing and time-weighted balances, from the span for which each reading held.
WITH readings AS (
    SELECT * FROM bank_balances
    WHERE account IS NOT NULL AND balance IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account, observed_at ORDER BY snapshot_id DESC) = 1
), spans AS (
    SELECT *, lead(observed_at, 1, TIMESTAMPTZ '2024-01-30 23:45:30+00')
              OVER (PARTITION BY account ORDER BY observed_at) AS held_until
    FROM readings
    WHERE observed_at <= TIMESTAMPTZ '2024-01-30 23:45:30+00'
), span_days AS (
    SELECT *, timezone('America/Sao_Paulo', observed_at)::DATE AS observed_day,
           unnest(generate_series(observed_day, timezone('America/Sao_Paulo', held_until)::DATE, INTERVAL 1 DAY)) AS day
    FROM spans
), pieces AS (
    SELECT *, epoch_us(least(held_until, timezone('America/Sao_Paulo', day + INTERVAL 1 DAY)))
              - epoch_us(greatest(observed_at, timezone('America/Sao_Paulo', day))) AS length
    FROM span_days
)
SELECT account, day::DATE AS day, count(*) FILTER (day = observed_day) AS snapshot_count,
       min(balance) FILTER (day = observed_day) AS low, max(balance) FILTER (day = observed_day) AS high,
       arg_max(balance, observed_at) AS closing,
       sum(balance::DECIMAL(38, 2) * length)::DOUBLE / nullif(sum(length), 0) AS avg_balance
FROM pieces
GROUP BY ALL

WITH closes AS (
    SELECT account, timezone('America/Sao_Paulo', observed_at)::DATE AS day,
           observed_at AS closed_at, balance AS closing
    FROM bank_balances
    WHERE account IS NOT NULL AND balance IS NOT NULL AND observed_at <= TIMESTAMPTZ '2024-01-30 23:45:30+00'
    QUALIFY row_number() OVER (PARTITION BY account, day ORDER BY observed_at DESC, snapshot_id DESC) = 1
), periods AS (
    SELECT *, lag(closed_at) OVER earlier AS opened_at, lag(closing) OVER earlier AS opening
    FROM closes
    WINDOW earlier AS (PARTITION BY account ORDER BY day)
    QUALIFY opened_at IS NOT NULL
), flows AS (
    SELECT provider, coalesce(finalized_at, created_at) AS moved_at,
           CASE method WHEN 'PIX' THEN amount ELSE 0 END AS inflow,
           CASE method WHEN 'PIXOUT' THEN amount ELSE 0 END AS outflow
    FROM payments
    WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT') AND amount IS NOT NULL
), carried AS (
    SELECT *, sum(outflow - inflow) OVER (PARTITION BY account, day ORDER BY moved_at) AS drawn
    FROM periods LEFT JOIN flows ON provider = account AND moved_at > opened_at AND moved_at <= closed_at
)
SELECT account, day, opening, closing,
       coalesce(sum(inflow), 0)::DECIMAL(28, 2) AS paid_in,
       coalesce(sum(outflow), 0)::DECIMAL(28, 2) AS paid_out,
       (paid_out - paid_in + closing - opening)::DECIMAL(28, 2) AS unexplained,
       greatest(max(drawn), 0)::DECIMAL(28, 2) AS peak_outflow
FROM carried
GROUP BY account, day, opening, closing

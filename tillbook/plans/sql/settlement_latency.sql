-- Nearest-rank percentiles of the time to settle.
WITH sorted AS (
    SELECT timezone('America/Sao_Paulo', finalized_at)::DATE AS day, provider, method, count(*) AS txn_count,
           list_sort(list((epoch_us(finalized_at) - epoch_us(created_at)) / 1e6)) AS latencies
    FROM payments
    WHERE status = 'PAID' AND finalized_at >= created_at
    GROUP BY ALL
)
SELECT day, provider, method, txn_count, list_avg(latencies) AS mean_seconds,
       latencies[(50 * txn_count + 99) // 100] AS p50_seconds,
       latencies[(95 * txn_count + 99) // 100] AS p95_seconds,
       latencies[(99 * txn_count + 99) // 100] AS p99_seconds,
       latencies[txn_count] AS max_seconds
FROM sorted

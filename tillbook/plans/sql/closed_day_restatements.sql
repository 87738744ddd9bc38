-- Paid totals as the feed showed them at the day's end, where they differ from the final ones.
WITH versions AS (
    SELECT DISTINCT *, timezone('America/Sao_Paulo', created_at)::DATE AS day FROM payment_changes
), marked AS (
    SELECT *,
           version = (SELECT max(version) FROM versions WHERE payment_id = this.payment_id) AS is_final,
           version = (
               SELECT max(version) FROM versions
               WHERE payment_id = this.payment_id AND timezone('America/Sao_Paulo', received_at)::DATE <= this.day
           ) AS was_reported
    FROM versions AS this
    WHERE status = 'PAID' AND merchant_id IS NOT NULL AND day IS NOT NULL
)
SELECT merchant_id, day, count(*) FILTER (was_reported) AS reported_count, count(*) FILTER (is_final) AS final_count,
       coalesce(sum(amount) FILTER (was_reported), 0)::DECIMAL(28, 2) AS reported_volume,
       coalesce(sum(amount) FILTER (is_final), 0)::DECIMAL(28, 2) AS final_volume
FROM marked
GROUP BY ALL
HAVING reported_count <> final_count OR reported_volume <> final_volume

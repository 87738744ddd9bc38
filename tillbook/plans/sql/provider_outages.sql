-- Runs of hours with five or more attempts of which at least half failed.
WITH attempts AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, created_at, 'UTC') AS hour_start
    FROM payments
    WHERE status IN ('PAID', 'FAIL') AND provider IS NOT NULL AND created_at IS NOT NULL
), bad_hours AS (
    SELECT provider, hour_start,
           hour_start - to_hours(row_number() OVER (PARTITION BY provider ORDER BY hour_start)) AS outage
    FROM attempts
    GROUP BY provider, hour_start
    HAVING count(*) >= 5 AND 2 * count(*) FILTER (status = 'FAIL') >= count(*)
)
SELECT provider, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS attempt_count, count(*) FILTER (status = 'FAIL') AS fail_count,
       coalesce(sum(amount) FILTER (status = 'FAIL'), 0)::DECIMAL(28, 2) AS failed_volume,
       count(DISTINCT merchant_id) FILTER (status = 'FAIL') AS merchants_hit
FROM attempts JOIN bad_hours USING (provider, hour_start)
GROUP BY provider, outage

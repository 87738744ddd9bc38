-- The cumulative-sum chart of failures above 15%, stepped through hour by hour.
WITH RECURSIVE attempts AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, created_at, 'UTC') AS hour_start
    FROM payments
    WHERE status IN ('PAID', 'FAIL') AND provider IS NOT NULL AND created_at IS NOT NULL
), hours AS MATERIALIZED (
    SELECT provider, hour_start, count(*) AS attempt_count, count(*) FILTER (status = 'FAIL') AS fail_count,
           row_number() OVER (PARTITION BY provider ORDER BY hour_start) AS step
    FROM attempts
    GROUP BY provider, hour_start
), chart AS (
    SELECT DISTINCT provider, 0::BIGINT AS step, 0::DECIMAL(28, 2) AS excess_failures FROM hours
    UNION ALL
    SELECT hours.provider, hours.step, greatest(excess_failures + fail_count - 0.15 * attempt_count, 0)
    FROM chart JOIN hours ON hours.provider = chart.provider AND hours.step = chart.step + 1
)
SELECT provider, hour_start, attempt_count, fail_count, excess_failures, excess_failures >= 10 AS is_alert
FROM hours JOIN chart USING (provider, step)

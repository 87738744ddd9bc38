-- Failure rates in windows of 15 minutes that start every 5.
WITH outcomes AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, changed_at, 'UTC') - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT DISTINCT * FROM payment_changes WHERE status IN ('PAID', 'FAIL'))
)
SELECT provider, window_start, count(*) AS outcome_count, count(*) FILTER (status = 'FAIL') AS fail_count,
       fail_count / outcome_count AS failure_rate
FROM outcomes
GROUP BY provider, window_start

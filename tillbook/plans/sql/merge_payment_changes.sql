-- The extract as amended by the whole change feed.
WITH newest AS (
    SELECT * FROM payment_changes QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY version DESC) = 1
)
SELECT * FROM payments ANTI JOIN newest USING (payment_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at) FROM newest

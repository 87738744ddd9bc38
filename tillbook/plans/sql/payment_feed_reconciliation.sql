-- Payments on which the extract and the newest version in the feed disagree.
WITH newest AS (
    SELECT * FROM payment_changes QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY version DESC) = 1
)
SELECT payment_id, 'differs' AS finding,
       concat_ws(',',
           if(payments.merchant_id IS DISTINCT FROM newest.merchant_id, 'merchant_id', NULL),
           if(payments.status IS DISTINCT FROM newest.status, 'status', NULL),
           if(payments.method IS DISTINCT FROM newest.method, 'method', NULL),
           if(payments.provider IS DISTINCT FROM newest.provider, 'provider', NULL),
           if(payments.amount IS DISTINCT FROM newest.amount, 'amount', NULL),
           if(payments.created_at IS DISTINCT FROM newest.created_at, 'created_at', NULL),
           if(payments.finalized_at IS DISTINCT FROM newest.finalized_at, 'finalized_at', NULL)
       ) AS differing_columns,
       version
FROM payments JOIN newest USING (payment_id)
WHERE differing_columns <> ''
UNION ALL
SELECT payment_id, 'not_in_extract', NULL, version FROM newest ANTI JOIN payments USING (payment_id)
UNION ALL
SELECT payment_id, 'not_in_feed', NULL, NULL FROM payments ANTI JOIN newest USING (payment_id)
WHERE created_at >= (SELECT min(changed_at) FROM payment_changes)

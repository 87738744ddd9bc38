-- Each merchant's nth credit of an amount with its nth debit of that amount.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_id, amount ORDER BY created_at, adjustment_id) AS nth
    FROM adjustments
    WHERE created_at IS NOT NULL
)
SELECT credit.adjustment_id AS credit_id, debit.adjustment_id AS debit_id, credit.merchant_id, credit.amount,
       credit.created_at AS credited_at, debit.created_at AS debited_at
FROM numbered AS credit
JOIN numbered AS debit
  ON debit.merchant_id = credit.merchant_id AND debit.amount = -credit.amount AND debit.nth = credit.nth
WHERE credit.amount > 0

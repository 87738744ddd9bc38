-- Nightly balance texts as numbers, with a flag on the unreadable ones.
WITH trimmed AS (
    SELECT *, regexp_replace(balance, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS text FROM merchant_snapshots
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN try_cast(text AS DECIMAL(18, 4)) END AS number
    FROM trimmed
)
SELECT merchant_id, taken_at, coalesce(number, 0) AS balance,
       number IS NULL AND lower(coalesce(text, '')) NOT IN ('', 'none', 'nan') AS balance_rejected
FROM parsed

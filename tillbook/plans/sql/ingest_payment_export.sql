-- Every dump line's verdict, with the typed values of the loaded ones.
WITH split AS (
    SELECT line_id, line, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){8}') AS is_record,
           list_transform(
               regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1),
               lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
           ) AS fields
    FROM payment_export
), typed AS (
    SELECT *,
           list_transform(fields[1:2], lambda id: if(id SIMILAR TO '[0-9]+', try_cast(id AS BIGINT), NULL)) AS ids,
           if(fields[6] SIMILAR TO '-?[0-9]{1,16}(\.[0-9]{1,2})?', fields[6], NULL)::DECIMAL(18, 2) AS amount,
           list_transform(fields[7:8], lambda text: if(
               text SIMILAR TO
               '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-]((0\d|1[0-7]):[0-5]\d|18:00)'
               AND text NOT LIKE '0000%', try_cast(text AS TIMESTAMPTZ), NULL
           )) AS times
    FROM split
), checked AS (
    SELECT *, CASE WHEN coalesce(line, '') = '' OR line LIKE 'id,%' THEN 'skipped'
                   WHEN NOT is_record THEN 'malformed'
                   WHEN ids[1] IS NULL OR list_count(ids) < list_count(fields[1:2]) THEN 'bad_id'
                   WHEN amount IS NULL AND fields[6] IS NOT NULL THEN 'bad_amount'
                   WHEN list_count(times) < list_count(fields[7:8]) THEN 'bad_time' END AS fault
    FROM typed
), loaded AS (
    SELECT line_id, ids[1] AS payment_id, ids[2] AS merchant_id, fields[3] AS status, fields[4] AS method,
           fields[5] AS provider, amount, times[1] AS created_at, times[2] AS finalized_at
    FROM checked
    WHERE fault IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY ids[1])
)
SELECT line_id, coalesce(fault, if(payment_id IS NULL, 'superseded', 'loaded')) AS verdict, loaded.* EXCLUDE (line_id)
FROM checked LEFT JOIN loaded USING (line_id)

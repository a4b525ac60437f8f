-- The last usable reply for each contract and date, as a list of payments.
WITH parsed AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS items
    FROM benefit_replies
    WHERE json_type(try_cast(body AS JSON)) = 'ARRAY'
)
SELECT contract_no, value_date,
       [{'month': (x ->> 'month')::INTEGER, 'benefit': (x ->> 'benefit')::DECIMAL(20, 6)}
        FOR x IN items] AS payments
FROM parsed
WHERE len(items) = len([x FOR x IN items
    IF json_type(x, '$.month') IN ('BIGINT', 'UBIGINT')
       AND try_cast(x ->> 'month' AS INTEGER) IS NOT NULL
       AND (json_type(x, '$.benefit') = 'NULL'
            OR json_type(x, '$.benefit') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND try_cast(x ->> 'benefit' AS DECIMAL(20, 6)) IS NOT NULL)])
QUALIFY row_number() OVER (PARTITION BY contract_no, value_date ORDER BY reply_id DESC) = 1

-- Uses: last_id
WITH parsed AS (
    SELECT *, try_cast(body AS JSON) AS doc, json_extract(doc, '$.alpha') AS alpha,
           json_extract(doc, '$.rfr[*]') AS spots, json_extract(doc, '$.price[*]') AS prices
    FROM curve_replies ANTI JOIN curve_headers USING (value_date, swap_id)
), winners AS (
    SELECT * FROM parsed
    WHERE json_type(alpha) <> 'NULL'
      AND json_type(doc, '$.rfr') = 'ARRAY' AND json_type(doc, '$.price') = 'ARRAY'
      AND len([x FOR x IN list_concat([alpha], spots, prices)
               IF json_type(x) <> 'NULL' AND try_cast(x::VARCHAR AS DECIMAL(18, 12)) IS NULL]) = 0
    QUALIFY row_number() OVER (PARTITION BY value_date, swap_id ORDER BY reply_id DESC) = 1
), numbered AS (
    SELECT *, (FROM last_id) + row_number() OVER (ORDER BY value_date, swap_id) AS projection_id,
           least(len(spots), len(prices), 1801) AS n
    FROM winners
)
SELECT projection_id, value_date, swap_id, alpha::VARCHAR::DECIMAL(18, 12) AS alpha,
       unnest(range(n))::INTEGER AS month, unnest(range(n)) / 12 AS maturity,
       try_cast(unnest(spots[:n])::VARCHAR AS DECIMAL(18, 12)) AS spot_value,
       try_cast(unnest(prices[:n])::VARCHAR AS DECIMAL(18, 12)) AS price
FROM numbered

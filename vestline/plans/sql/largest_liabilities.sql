-- Uses: priced_benefits
WITH valued AS (
    SELECT table_code, contract_no, sum(benefit * price) AS present_value
    FROM priced_benefits
    GROUP BY table_code, contract_no
    HAVING present_value > 0
)
SELECT table_code, (row_number() OVER w)::INTEGER AS position, contract_no, present_value,
       sum(present_value) OVER w / sum(present_value) OVER (PARTITION BY table_code)
           AS cumulative_share
FROM valued
WINDOW w AS (PARTITION BY table_code ORDER BY round(present_value, 2) DESC, contract_no)
QUALIFY position <= 100

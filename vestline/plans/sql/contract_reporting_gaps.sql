WITH intervals AS (
    SELECT contract_no, value_date AS last_report,
           lead(value_date) OVER (PARTITION BY contract_no ORDER BY value_date) AS next_report,
           date_diff('month', last_report, next_report)::INTEGER AS months
    FROM contract_snapshots
), rhythms AS (
    SELECT contract_no, months AS usual_months
    FROM intervals
    WHERE months > 0
    GROUP BY contract_no, months
    HAVING count(*) > 1
    QUALIFY row_number() OVER (PARTITION BY contract_no ORDER BY count(*) DESC, months) = 1
)
SELECT contract_no, last_report, next_report, usual_months,
       ((months - 1) // usual_months)::BIGINT AS n_missed
FROM intervals JOIN rhythms USING (contract_no)
WHERE months > usual_months

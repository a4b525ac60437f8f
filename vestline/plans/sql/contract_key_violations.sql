-- Uses: contract_rows
WITH grouped AS (
    SELECT file_id, contract_no, value_date, count(*) AS n_lines, min(line_no) AS first_line_no,
           count(DISTINCT (birth_date, sex, vesting_age, guarantee, pay_period, table_code))
               AS n_distinct
    FROM contract_rows
    WHERE well_formed
    GROUP BY file_id, contract_no, value_date
)
SELECT file_id, contract_no, value_date,
       CASE WHEN contract_no IS NULL OR value_date IS NULL THEN 'null_key'
            WHEN n_distinct > 1 THEN 'conflict'
            ELSE 'repeat' END AS reason,
       n_lines, n_distinct, first_line_no
FROM grouped
WHERE reason = 'null_key' OR n_lines > 1

WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY contract_no ORDER BY value_date)
              - row_number() OVER (PARTITION BY contract_no, birth_date, sex, vesting_age,
                                                pay_period, table_code
                                   ORDER BY value_date) AS island
    FROM contract_snapshots
)
SELECT contract_no, min(value_date) AS valid_from,
       lead(min(value_date)) OVER (PARTITION BY contract_no ORDER BY min(value_date)) AS valid_to,
       birth_date, sex, vesting_age, pay_period, table_code, count(*) AS n_snapshots
FROM islands
GROUP BY contract_no, birth_date, sex, vesting_age, pay_period, table_code, island

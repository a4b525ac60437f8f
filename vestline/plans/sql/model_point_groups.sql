-- Uses: latest_snapshots AS chosen, projected
SELECT table_code, sex, age_months, z, pay_period, count(*) AS n_contracts,
       sum(guarantee)::DECIMAL(30, 6) AS total_guarantee, min(contract_no) AS first_contract_no
FROM projected
GROUP BY table_code, sex, age_months, z, pay_period

-- Uses: latest_merged AS chosen, projected
SELECT contract_no, value_date, min(month) AS first_month, max(month) AS last_month,
       count(*) AS n_months, sum(benefit) AS total_benefit
FROM (SELECT contract_no, value_date, unnest(payments, recursive := true) FROM projected)
GROUP BY contract_no, value_date

-- Uses: benefits
SELECT table_code, month, last_day(value_date + to_months(month)) AS pay_date,
       count(*) AS n_contracts, count(*) FILTER (month = first_month) AS n_starting,
       sum(b.benefit) AS benefit,
       sum(sum(b.benefit)) OVER (PARTITION BY table_code ORDER BY month) AS cumulative_benefit
FROM (SELECT *, min(month) OVER (PARTITION BY contract_no) AS first_month FROM benefits) b
GROUP BY table_code, month, value_date

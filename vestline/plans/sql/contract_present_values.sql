-- Uses: priced_benefits
SELECT contract_no, value_date, (FROM home_curve) AS projection_id,
       coalesce(sum(benefit * price), 0) AS present_value,
       sum(benefit * price * month / 12) / nullif(present_value, 0) AS duration,
       count(month) - count(price) AS n_unpriced
FROM projected LEFT JOIN priced_benefits USING (contract_no, value_date)
GROUP BY contract_no, value_date

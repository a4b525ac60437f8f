SELECT value_date, grouping(table_code) = 1 AS all_codes, grouping(sex) = 1 AS all_sexes,
       table_code, sex, count(*) AS n_contracts, sum(guarantee)::DECIMAL(30, 6) AS total_guarantee,
       avg(date_diff('month', birth_date, value_date)) AS mean_age_months
FROM contract_snapshots
GROUP BY value_date, CUBE (table_code, sex)

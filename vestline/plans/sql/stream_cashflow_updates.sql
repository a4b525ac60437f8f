-- Uses: governing_rows AS chosen, projected
SELECT contract_no, value_date, file_id, coalesce(len(payments), 0) AS n_months,
       coalesce(list_sum([x.benefit FOR x IN payments]), 0) AS total_benefit
FROM chosen LEFT JOIN projected USING (contract_no, value_date, file_id)

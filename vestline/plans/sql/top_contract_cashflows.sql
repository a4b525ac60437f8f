-- Uses: benefits
SELECT contract_no, value_date, month, benefit
FROM benefits
WHERE contract_no = (SELECT max(contract_no) FROM chosen)

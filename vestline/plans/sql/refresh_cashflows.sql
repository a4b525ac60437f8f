-- Uses: benefits
SELECT contract_no, value_date, month, benefit FROM benefits

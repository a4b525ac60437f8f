-- Uses: contract_rows
SELECT * FROM contract_rows

-- The delivered row of each contract with the latest date, then the latest file.
-- Uses: delivered_contracts
SELECT * FROM delivered_contracts
QUALIFY row_number() OVER (PARTITION BY contract_no ORDER BY value_date DESC, file_id DESC) = 1

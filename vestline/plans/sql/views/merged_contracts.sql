-- The contract snapshots with all valid files applied.
-- Uses: delivered_contracts
SELECT *
FROM (SELECT * FROM contract_snapshots UNION ALL BY NAME SELECT * FROM delivered_contracts)
QUALIFY row_number() OVER (PARTITION BY contract_no, value_date
                           ORDER BY file_id DESC NULLS LAST) = 1

-- Uses: merged_contracts
SELECT * FROM merged_contracts

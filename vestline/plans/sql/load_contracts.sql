-- Uses: merged_contracts
SELECT * EXCLUDE (file_id) FROM merged_contracts

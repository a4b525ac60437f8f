-- The snapshots of the latest valuation date once all valid files are applied.
-- Uses: merged_contracts
SELECT * FROM merged_contracts WHERE value_date = (SELECT max(value_date) FROM merged_contracts)

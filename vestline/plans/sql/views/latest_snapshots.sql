-- The snapshots of the latest valuation date.
SELECT * FROM contract_snapshots
WHERE value_date = (SELECT max(value_date) FROM contract_snapshots)

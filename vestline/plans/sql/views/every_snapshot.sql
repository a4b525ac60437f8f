-- The snapshots of all dates.
SELECT * FROM contract_snapshots

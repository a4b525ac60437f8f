-- The expected benefits of the latest portfolio, one row per contract and month.
-- Uses: latest_snapshots AS chosen, projected
SELECT contract_no, value_date, table_code, guarantee, unnest(payments, recursive := true)
FROM projected

-- The id of the curve that discounts the latest portfolio.
SELECT projection_id FROM curve_headers
WHERE swap_id = 'QVSW' AND value_date <= (SELECT max(value_date) FROM contract_snapshots)
ORDER BY value_date DESC, projection_id DESC
LIMIT 1

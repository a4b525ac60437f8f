SELECT 'swap_quotes' AS table_name, count(*) AS n_rows,
       count(DISTINCT (value_date, swap_id, tenor)) AS n_keys,
       count(*) - (SELECT count(*) FROM swap_quotes WHERE COLUMNS(*) IS NOT NULL) AS n_incomplete
FROM swap_quotes
UNION ALL
SELECT 'contract_snapshots', count(*), count(DISTINCT (contract_no, value_date)),
       count(*) - (SELECT count(*) FROM contract_snapshots WHERE COLUMNS(*) IS NOT NULL)
FROM contract_snapshots
UNION ALL
SELECT 'curve_headers', count(*), count(DISTINCT projection_id),
       count(*) - (SELECT count(*) FROM curve_headers WHERE COLUMNS(*) IS NOT NULL)
FROM curve_headers
UNION ALL
SELECT 'curve_points', count(*), count(DISTINCT (projection_id, month)),
       count(*) - (SELECT count(*) FROM curve_points WHERE COLUMNS(*) IS NOT NULL)
FROM curve_points
UNION ALL
SELECT 'cashflows', 0, 0, 0

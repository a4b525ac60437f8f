-- Uses: liquid_sets
SELECT value_date, swap_id, count(*) AS n_quotes, coalesce(len(tenors), 0) AS n_liquid,
       [t FOR t IN [2, 3, 5, 10] IF NOT list_contains(coalesce(tenors, []), t)] AS missing_tenors
FROM swap_quotes
ANTI JOIN curve_headers USING (value_date, swap_id)
LEFT JOIN liquid_sets USING (value_date, swap_id)
GROUP BY value_date, swap_id, tenors

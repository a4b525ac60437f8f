-- Uses: every_snapshot AS chosen, projected, current_curves
WITH counted AS (
    SELECT value_date, table_code, count(*) AS n_contracts FROM projected GROUP BY ALL
), monthly AS (
    SELECT value_date, table_code, month, sum(benefit) AS benefit
    FROM (SELECT value_date, table_code, unnest(payments, recursive := true) FROM projected)
    GROUP BY ALL
), dated AS (
    SELECT counted.*, projection_id
    FROM counted ASOF LEFT JOIN (FROM current_curves WHERE swap_id = 'QVSW') USING (value_date)
)
SELECT value_date, table_code, projection_id, n_contracts,
       coalesce(sum(benefit), 0) AS total_benefit,
       if(projection_id IS NULL, NULL, coalesce(sum(benefit * price), 0)) AS present_value
FROM dated
LEFT JOIN monthly USING (value_date, table_code)
LEFT JOIN curve_points USING (projection_id, month)
GROUP BY value_date, table_code, projection_id, n_contracts

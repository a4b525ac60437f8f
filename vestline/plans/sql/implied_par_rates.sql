-- Uses: current_curves, annual_factors
WITH sides AS (
    SELECT value_date, swap_id, 'model' AS side, projection_id FROM current_curves
    UNION ALL
    SELECT value_date, p.swap_id, 'regulator', projection_id
    FROM current_curves c JOIN curve_pairs p ON c.swap_id = p.regulator_swap_id
)
SELECT value_date, swap_id, tenor, side, projection_id,
       (value - 0.001)::DECIMAL(19, 12) AS adjusted_quote,
       (1 - arg_max(discount_factor, year)) / sum(discount_factor) AS implied_rate
FROM swap_quotes JOIN sides USING (value_date, swap_id) JOIN annual_factors USING (projection_id)
WHERE value IS NOT NULL AND year <= tenor
GROUP BY value_date, swap_id, tenor, side, projection_id, value
HAVING count(*) = tenor

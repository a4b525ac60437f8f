-- Uses: benefits, monthly_factors
WITH pick AS (
    SELECT m.value_date AS curve_date, m.projection_id AS model_id, r.projection_id AS regulator_id
    FROM curve_pairs p
    JOIN current_curves m ON m.swap_id = p.swap_id
    JOIN current_curves r ON r.swap_id = p.regulator_swap_id AND r.value_date = m.value_date
    WHERE p.swap_id = 'QVSW' AND m.value_date <= (SELECT max(value_date) FROM contract_snapshots)
    ORDER BY curve_date DESC
    LIMIT 1
), factors AS (
    SELECT p.month, price, discount_factor
    FROM pick
    JOIN curve_points p ON p.projection_id = model_id AND price IS NOT NULL
    JOIN monthly_factors f ON f.projection_id = regulator_id AND f.month = p.month
)
SELECT table_code, curve_date, coalesce(sum(benefit * price), 0) AS model_value,
       coalesce(sum(benefit * discount_factor), 0) AS regulator_value
FROM (SELECT DISTINCT table_code, curve_date FROM projected, pick)
LEFT JOIN benefits USING (table_code)
LEFT JOIN factors USING (month)
GROUP BY table_code, curve_date

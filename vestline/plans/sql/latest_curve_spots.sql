-- Uses: current_curves
SELECT swap_id, value_date, projection_id, month, maturity, spot_value
FROM current_curves c JOIN curve_points USING (projection_id)
WHERE value_date = (SELECT max(value_date) FROM current_curves WHERE swap_id = c.swap_id)

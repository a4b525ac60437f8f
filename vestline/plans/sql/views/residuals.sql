-- The gap between each pair of current curves in every month that both have.
-- Uses: current_curves
SELECT m.projection_id AS model_id, r.projection_id AS regulator_id, m.value_date, m.swap_id,
       mp.month, mp.spot_value AS model_spot, rp.spot_value AS regulator_spot,
       ((mp.spot_value::DECIMAL(30, 12) - rp.spot_value) * 10000)::DECIMAL(20, 8) AS bps
FROM curve_pairs p
JOIN current_curves m ON m.swap_id = p.swap_id
JOIN current_curves r ON r.swap_id = p.regulator_swap_id AND r.value_date = m.value_date
JOIN curve_points mp ON mp.projection_id = m.projection_id
JOIN curve_points rp ON rp.projection_id = r.projection_id AND rp.month = mp.month

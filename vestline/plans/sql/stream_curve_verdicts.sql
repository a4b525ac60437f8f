-- Uses: sheet_spots, current_curves
SELECT file_id, field_no, m.projection_id AS model_id, count(*) AS n_points,
       max(abs(mp.spot_value::DECIMAL(30, 12) - s.spot_value) * 10000)::DECIMAL(20, 8)
           AS max_abs_bps,
       if(max_abs_bps < 1.2, 'PASSED', 'FAILED') AS verified_by
FROM sheet_spots s
JOIN curve_pairs p ON p.regulator_swap_id = s.swap_id
JOIN current_curves m ON m.swap_id = p.swap_id AND m.value_date = s.value_date
JOIN curve_points mp ON mp.projection_id = m.projection_id AND mp.month = s.month
WHERE mp.spot_value IS NOT NULL
GROUP BY file_id, field_no, m.projection_id

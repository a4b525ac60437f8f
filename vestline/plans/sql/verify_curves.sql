-- Uses: loaded_points
WITH gaps AS (
    SELECT m.projection_id AS model_id, r.projection_id AS regulator_id, m.value_date, m.swap_id,
           abs(mp.spot_value::DECIMAL(30, 12) - rp.spot_value) * 10000 AS size
    FROM curve_pairs p
    JOIN current_curves m ON m.swap_id = p.swap_id
    JOIN loaded_headers r ON r.swap_id = p.regulator_swap_id AND r.value_date = m.value_date
    JOIN curve_points mp ON mp.projection_id = m.projection_id
    JOIN loaded_points rp ON rp.projection_id = r.projection_id AND rp.month = mp.month
)
SELECT model_id, regulator_id, value_date, swap_id, count(*) AS n_points,
       max(size)::DECIMAL(20, 8) AS max_abs_bps, count(*) FILTER (size >= 1.2) AS n_breaches,
       if(max(size) >= 1.2, 'FAILED', 'PASSED') AS verified_by
FROM gaps
WHERE size IS NOT NULL
GROUP BY model_id, regulator_id, value_date, swap_id

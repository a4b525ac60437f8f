-- Uses: current_curves
WITH successive AS (
    SELECT projection_id, value_date, swap_id,
           lag(projection_id) OVER (PARTITION BY swap_id ORDER BY value_date) AS previous_id
    FROM current_curves
    QUALIFY previous_id IS NOT NULL
), shifts AS (
    SELECT s.projection_id, n.month,
           ((n.spot_value::DECIMAL(30, 12) - o.spot_value) * 10000)::DECIMAL(20, 8) AS bps
    FROM successive s
    JOIN curve_points n ON n.projection_id = s.projection_id
    JOIN curve_points o ON o.projection_id = s.previous_id AND o.month = n.month
    WHERE bps IS NOT NULL
)
SELECT projection_id, value_date, swap_id, previous_id, count(bps) AS n_points,
       first(month ORDER BY abs(bps) DESC, month) AS peak_month,
       first(bps ORDER BY abs(bps) DESC, month) AS peak_bps
FROM successive LEFT JOIN shifts USING (projection_id)
GROUP BY projection_id, value_date, swap_id, previous_id

-- The current regulator curves, log-linear between their knots.
-- Uses: current_curves
WITH published AS (
    SELECT projection_id FROM current_curves WHERE starts_with(swap_id, 'EIOPA_')
), knots AS (
    SELECT projection_id, month, -month / 12 * ln(1 + spot_value) AS log_factor
    FROM curve_points JOIN published USING (projection_id)
    WHERE month > 0 AND spot_value > -1
    UNION ALL
    SELECT projection_id, 0, 0 FROM published
), grid AS (
    SELECT projection_id, unnest(generate_series(0, max(month)))::INTEGER AS month
    FROM knots GROUP BY projection_id
)
SELECT g.projection_id, g.month,
       exp(a.log_factor + (b.log_factor - a.log_factor) * (g.month - a.month)
                          / greatest(b.month - a.month, 1)) AS discount_factor,
       a.month = g.month AS is_knot
FROM grid g
ASOF JOIN knots a ON g.projection_id = a.projection_id AND g.month >= a.month
ASOF JOIN knots b ON g.projection_id = b.projection_id AND g.month <= b.month

-- Uses: current_curves
SELECT value_date, swap_id, c.projection_id, count(*) AS n_versions,
       c.alpha, c.last_updated, c.verified_by
FROM current_curves c JOIN curve_headers USING (value_date, swap_id)
GROUP BY ALL

-- The greatest id in use.
SELECT coalesce(max(projection_id), -1)
FROM (SELECT projection_id FROM curve_headers UNION SELECT projection_id FROM curve_points)

-- The ids of new curves are those of a stream that finds all sheets waiting.
-- Uses: loaded_points
SELECT value_date, swap_id, month, projection_id, is_new, alpha, spot_value
FROM loaded_headers JOIN loaded_points USING (projection_id)

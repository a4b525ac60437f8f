-- Uses: loaded_points
WITH headers AS (
    SELECT * EXCLUDE (is_new, file_id, field_no) FROM loaded_headers
    UNION ALL BY NAME
    SELECT * FROM curve_headers ANTI JOIN loaded_headers USING (projection_id)
)
SELECT * FROM headers JOIN loaded_points USING (projection_id) WHERE starts_with(swap_id, 'EIOPA_')

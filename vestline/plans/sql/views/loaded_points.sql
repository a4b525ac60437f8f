-- All points after loading the sheets.
-- Uses: loaded_headers, sheet_spots
WITH delivered AS (
    SELECT projection_id, is_new, month, spot_value
    FROM loaded_headers JOIN sheet_spots USING (file_id, field_no)
)
SELECT projection_id, month, maturity, coalesce(d.spot_value, p.spot_value) AS spot_value, price
FROM curve_points p LEFT JOIN delivered d USING (projection_id, month)
UNION ALL
SELECT projection_id, month, month / 12, spot_value, 1::DECIMAL(18, 12) FROM delivered WHERE is_new

-- The discount factors that the usable whole-year spots give.
SELECT projection_id, month // 12 AS year, pow(1 + spot_value, -month / 12) AS discount_factor
FROM curve_points
WHERE month % 12 = 0 AND month BETWEEN 12 AND 1800 AND spot_value > -1

-- Each expected benefit with the home curve's spot and price for its month, if any.
-- Uses: benefits, home_curve
SELECT benefits.*, spot_value, price
FROM benefits
LEFT JOIN (SELECT * FROM curve_points JOIN home_curve USING (projection_id)) USING (month)

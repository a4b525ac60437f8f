-- Uses: current_curves, annual_factors
SELECT f.*, if(f.year = 1, 1, p.discount_factor) / f.discount_factor - 1 AS forward_rate
FROM annual_factors f
SEMI JOIN current_curves c ON c.projection_id = f.projection_id
LEFT JOIN annual_factors p ON p.projection_id = f.projection_id AND p.year = f.year - 1

-- Uses: monthly_factors
SELECT * FROM monthly_factors

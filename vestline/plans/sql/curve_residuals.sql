-- Uses: residuals
SELECT * FROM residuals

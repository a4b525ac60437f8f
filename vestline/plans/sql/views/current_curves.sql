-- The header with the greatest id of each date and swap id.
SELECT *
FROM curve_headers
WHERE value_date IS NOT NULL AND swap_id IS NOT NULL
QUALIFY projection_id = max(projection_id) OVER (PARTITION BY value_date, swap_id)

-- Uses: quote_rows
SELECT identifier, swap_id, tenor, count(*) AS n_lines,
       min(value_date) AS first_date, max(value_date) AS last_date
FROM quote_rows
WHERE identifier IS NOT NULL
GROUP BY identifier, swap_id, tenor

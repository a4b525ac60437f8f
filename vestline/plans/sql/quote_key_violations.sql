-- Uses: quote_rows
SELECT file_id, value_date, swap_id, tenor,
       CASE WHEN value_date IS NULL OR swap_id IS NULL OR tenor IS NULL THEN 'null_key'
            WHEN count(DISTINCT [px_last]) > 1 THEN 'conflict'
            ELSE 'repeat' END AS reason,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM quote_rows
WHERE well_formed
GROUP BY file_id, value_date, swap_id, tenor
HAVING reason = 'null_key' OR n_lines > 1

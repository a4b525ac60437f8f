-- Each quote file with its arrival and status.
-- Uses: quote_rows
SELECT file_id, max(arrived_at) AS arrived_at, count(*) AS n_lines,
       CASE WHEN file_id IN (SELECT file_id FROM quote_rows WHERE NOT well_formed)
            THEN 'malformed'
            WHEN file_id IN (SELECT file_id FROM quote_rows
                             WHERE value_date IS NULL OR swap_id IS NULL OR tenor IS NULL)
            THEN 'null_key'
            WHEN file_id IN (SELECT file_id FROM quote_rows
                             GROUP BY file_id, value_date, swap_id, tenor
                             HAVING count(DISTINCT [px_last]) > 1)
            THEN 'conflict'
            ELSE 'loaded' END AS status
FROM quote_lines
GROUP BY file_id

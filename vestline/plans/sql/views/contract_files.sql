-- Each contract file with its arrival and status.
-- Uses: contract_rows
SELECT file_id, max(arrived_at) AS arrived_at, count(*) AS n_lines,
       CASE WHEN file_id IN (SELECT file_id FROM contract_rows WHERE NOT well_formed)
            THEN 'malformed'
            WHEN file_id IN (SELECT file_id FROM contract_rows
                             WHERE contract_no IS NULL OR value_date IS NULL)
            THEN 'null_key'
            WHEN file_id IN (SELECT file_id
                             FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM contract_rows)
                             GROUP BY file_id, contract_no, value_date
                             HAVING count(*) > 1)
            THEN 'conflict'
            ELSE 'loaded' END AS status
FROM contract_lines
GROUP BY file_id

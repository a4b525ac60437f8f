WITH files AS (
    SELECT feed, file_id, max(arrived_at) AS arrived_at, count(*) AS n_lines,
           list((line_no, line) ORDER BY line_no) AS content
    FROM (SELECT 'quotes' AS feed, * FROM quote_lines
          UNION ALL SELECT 'contracts', * FROM contract_lines
          UNION ALL SELECT 'sheets', * FROM sheet_lines)
    GROUP BY feed, file_id
)
SELECT feed, file_id, arrived_at, n_lines,
       min(file_id) OVER (PARTITION BY feed, content) AS original_file_id
FROM files
QUALIFY file_id > original_file_id

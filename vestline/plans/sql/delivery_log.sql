-- Uses: quote_files, contract_files, sheet_columns
SELECT 'quotes' AS feed, *,
       if(status = 'loaded', strftime(arrived_at, 'swaps_%Y_%m_%d_%H%M%S.csv'), NULL)
           AS archive_name
FROM quote_files
UNION ALL
SELECT 'contracts', *, NULL FROM contract_files
UNION ALL
SELECT 'sheets', file_id, max(arrived_at), count(*), if(newest IS NULL, 'malformed', 'loaded'),
       strftime(newest, 'eiopa_%Y-%m-%d.csv')
FROM sheet_lines
LEFT JOIN (SELECT file_id, max(value_date) AS newest FROM sheet_columns WHERE complete
           GROUP BY file_id) USING (file_id)
GROUP BY file_id, newest

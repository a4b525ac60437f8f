-- Each key of each valid contract file once.
-- Uses: contract_files
SELECT DISTINCT * EXCLUDE (line_no, well_formed)
FROM contract_rows
WHERE file_id IN (SELECT file_id FROM contract_files WHERE status = 'loaded')

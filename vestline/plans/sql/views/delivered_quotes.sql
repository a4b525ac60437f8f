-- Each key of each valid quote file once.
-- Uses: quote_files
SELECT DISTINCT file_id, value_date, swap_id, tenor, px_last AS value, f.arrived_at
FROM quote_rows JOIN quote_files f USING (file_id)
WHERE status = 'loaded'

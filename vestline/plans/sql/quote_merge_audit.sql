-- Uses: quote_entries
SELECT file_id,
       count(*) FILTER (position = 1) AS n_inserted,
       count(*) FILTER (position > 1 AND value IS DISTINCT FROM value_before) AS n_changed,
       count(*) FILTER (position > 1 AND value IS NOT DISTINCT FROM value_before) AS n_unchanged,
       max(nullif(abs(value::DECIMAL(30, 12) - value_before) * 10000, 0))::DECIMAL(20, 8)
           AS max_change_bps
FROM quote_files LEFT JOIN quote_entries USING (file_id)
WHERE status = 'loaded'
GROUP BY file_id
